from dwell.llm import decontamination as d

ITEM = "If a train leaves with Anna Berg at 9:15 and covers 120 km in 2 hours, how fast does Anna Berg travel on average that day?"


def test_quotations_and_new_values_are_found(spark):
    # made-up question and variations of it
    docs = [
        (1, f"Some intro text here. {ITEM} And more."),
        (2, ITEM.replace("Anna Berg", "Tom").replace("120 km", "75 miles").replace("9:15", "7")),
        (3, "If a train leaves with Tom at 9:15 and covers 120 km in 2 hours, how fast does Ida travel on average that day?"),
        (4, "Nothing of this is in the benchmark, though it also talks of a train and 2 hours of travel."),
        (5, None), (6, ""), (7, "one two three four five six seven"), (7, "one two three four five six seven"), (8, "word " * 20_000),
        (9, "xx " + ITEM[30:].upper()),
    ]
    items = [(0, ITEM), (1, "one two three four five six"), (2, None), (3, ""), (4, "a b"), (0, ITEM)]
    docs = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in d.quoted_items(docs, items).collect()}
    assert set(found) == {(1, 0), (2, 0), (7, 1)}
    assert found[1, 0] == found[2, 0] == found[7, 1] == 1
    assert {r.doc_id for r in d.without_quotations(docs, items).collect()} == {3, 4, 5, 6, 8, 9}
    assert d.quoted_items(docs.limit(0), items).count() == d.quoted_items(docs, items.limit(0)).count() == 0


def test_each_occurrence_is_checked_alone(spark):
    # made-up question, twice in a text with other values, and an item that repeats its own template
    again = "A bus drives 10 km in 1 hours and then it also stops there, a bus drives 20 km in 3 hours and then it also stops there."
    docs = [(1, f"{ITEM.replace('120 km', '90 km')} {ITEM}"), (2, f"{ITEM.replace('120 km', '90 km')} {ITEM.replace('120 km', '75 km')}"), (3, again)]
    items = spark.createDataFrame([(0, ITEM), (1, again)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in d.quoted_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found == {(1, 0): 1, (2, 0): 1, (3, 1): 1}


def test_names_may_begin_a_sentence(spark):
    # made-up word problem about other people; the third text mixes two of them up, the last only lists names
    item = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    docs = [(1, item.replace("Tom", "Ann").replace("5", "7")), (2, "Question: " + item.replace("Tom", "Eve Berg")),
            (3, item.replace("Tom", "Ann", 1).replace("Tom", "Bob")), (4, "Ann, Bob, Cid, Dan, Eve, Fay, Gus, Hal, Ida, Jim, Kim, Leo")]
    items = spark.createDataFrame([(0, item), (1, "Abe, Ben, Cat, Deb, Eli, Flo, Guy, Hew, Ike, Joe, Kay, Lou")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in d.quoted_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert {k: v for k, v in found.items() if k[1] == 0} == {(1, 0): 1, (2, 0): 1}


def test_lists_of_numbers_and_short_items(spark):
    # made-up items; other numbers in a row are no quotation of a series, the same ones are
    series = "What is the next number in this series: 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048"
    docs = [(1, "Readings of the day were 17 23 5 88 41 9 73 12 60 35 and 99 in all"), (2, f"Try this. {series}"), (3, "So what is 7 times 8? Who knows."),
            (4, "Hard one.\nWhat is 7*8?\nRight."), (5, "What is 7*9? No."), (6, None)]
    items = spark.createDataFrame([(0, series), (1, "What is 7*8?"), (2, "!"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in d.quoted_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found == {(2, 0), (4, 1)}


def test_only_stretches_shared_with_the_benchmark_are_searched(spark):
    # made-up words; every run of an item's words is quoted at every distance from the text's start
    item = [f"i{'abcdefghijklmnop'[k]}" for k in range(16)]
    words = [[f"w{'abcdefghij'[k]}" for k in range(before)] + item[at : at + 10] + ["end"] * 40 for at in range(7) for before in range(8)]
    docs = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(words)], "doc_id long, text string")
    short = spark.createDataFrame([(n, " ".join(item[:n])) for n in range(5, 10)] + [(16, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_windows for r in d.quoted_items(docs, short).collect()}
    runs = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    expected = {(n, k): len(runs(w, min(k, 10)) & runs(item[:k], min(k, 10))) for n, w in enumerate(words) for k in (5, 6, 7, 8, 9, 16)}
    assert found == {k: v for k, v in expected.items() if v}

    templates = docs.selectExpr("doc_id", "false AS capitals", "split(text, ' ') AS words")
    items = spark.createDataFrame([(False, item, 10)], "capitals boolean, item_words array<string>, length int")
    assert d.shared_stretches(templates, items, [10]).count() <= 2 * len(words)
