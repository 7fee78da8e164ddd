"""Exact duplicates by merging sorted runs of text digests in a tree.

Every partition reduces its own rows to a sorted run: one entry for each
distinct text, with the identifier to keep and the number of copies. In each
round, the runs of ``FAN_IN`` neighbours are exchanged and merged, and the
identifier to keep is chosen again. A text in a third of all rows so gives one
entry per partition, of which no merge ever meets more than ``FAN_IN``. Entries
count as equal only if the whole SHA-256 digest and the length in bytes agree.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.runtime import write_and_reload

#: Runs that one merge takes in.
FAN_IN = 16


def equal_texts(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups rows whose texts are identical after lower-casing A-Z.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    ``smallest`` or ``largest`` identifier of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the lower-cased text. Exactly one row of a
    group is kept, also where identifiers repeat. A null text is an empty one;
    a row without identifier is kept only if its whole group has none.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is {keep!r}; it can be 'smallest' or 'largest'")
    text = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = write_and_reload(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("bytes"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    missing = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()
    best = F.min if keep == "smallest" else F.max
    # the upper bits of a row number name the partition that read the row
    runs = rows.select("digest", "bytes", F.struct(missing.alias("last"), "doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("copies"), F.shiftright("row", 33).alias("run"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", "digest", "bytes").agg(best("keep").alias("keep"), F.sum("copies").alias("copies"))
        left = -(-left // FAN_IN)
        if left == 1:
            break
    repeated = runs.where("copies > 1").select("digest", "bytes", "keep", "copies")
    return rows.join(repeated, ["digest", "bytes"], "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

