"""Archive web pages as WARC records, storing each larger payload once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import small_side, written
from lendspark.llm.warc import register

# Payloads of fewer bytes are stored again each time.
LEAST_SHARED = 1_000
_ID = "urn:page:"


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_shared: int = LEAST_SHARED) -> None:
    """Write one record per page into the new archive ``path``.

    Of equal payloads of at least ``least_shared`` bytes, the page with the largest id is stored as a response
    and the others as revisits that refer to it. A null page is an empty payload. Pages with a null id are
    responses unless an equal payload has an id. Repeated rows of the largest id are all responses.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"),
                         F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = (pages.where(F.col("payload_bytes") >= least_shared).groupBy("payload_digest")
              .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n"))
    rows = pages.join(small_side(written(shared, "shared-payloads")), "payload_digest", "left")
    again = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    archive = f"{_ID}{uuid.uuid4()}:"  # the same page may also lie in other archives
    name = lambda c: F.concat(F.lit(archive), F.coalesce(F.col(c).cast("string"), F.lit("")))
    register(pages.sparkSession)
    (rows.select(name("id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
                 F.when(again, name("first")).alias("refers_to"), "payload_digest", "payload_bytes",
                 F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def read_archive(spark, path: str) -> DataFrame:
    """The records of an archive of pages with ``page_id`` and ``refers_to`` as page ids."""
    register(spark)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return (spark.read.format("warc").load(path)
            .select(page("record_id").alias("page_id"), "record_type", "target_uri", page("refers_to").alias("refers_to"),
                    "payload_digest", "payload_bytes", "payload"))
