from dwell.llm import reputation


def test_hosts_without_labels_follow_their_domain_then_their_suffix(spark):
    labelled = [(f"http://h{i % 30}.bad.net/{i}", 1) for i in range(300)] + [(f"http://good{i % 50}.net/{i}", 0) for i in range(600)]
    labelled += [(f"http://s{i % 60}.junk/{i}", 1) for i in range(300)] + [(f"http://fine.bad.net/{i}", 0) for i in range(60)]
    labelled += [(f"http://10.0.{i % 30}.1/{i}", 1) for i in range(300)]
    asked = {"http://new.bad.net/": "block", "http://new.bad.net:8080/": "block", "http://other.net/": "allow", "http://new.junk/": "block",
             "http://fine.bad.net/": "allow", "http://new.museum/": "allow", "http://10.9.9.1/": "allow"}
    urls = [u for u, _ in labelled] + list(asked)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(labelled)], "page_id long, bad int")
    got = {urls[r.page_id]: r.verdict for r in reputation.judge(pages, outcomes, {"example.org/": "allow"}).where(f"page_id >= {len(labelled)}").collect()}
    assert got == asked
