import pytest

from dwell.plans import views


def test_views_answer_sql(spark, data_root):
    names = views.register(spark, f"{data_root}/sf0.001", jobs=["status_time_report"])
    assert "status_rows" in names and "status_time_report" in names
    n = spark.sql("SELECT count(*) AS n FROM status_time_report").first()["n"]
    m = spark.sql(
        "SELECT count(*) AS n FROM status_time_report r JOIN status_classes c ON c.status = r.status"
    ).first()["n"]
    assert n == m > 0
    with pytest.raises(ValueError):
        views.register(spark, f"{data_root}/sf0.001", jobs=["no_such_job"])
