"""Incremental scraping that can be stopped and resumed as more pages are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rostrum.operators.pages import prefilter_fetches
from rostrum.operators.scraping import (
    STATEMENT_FIELDS,
    Fields,
    scrape_urls,
    explode_records,
)
from rostrum.schema import to_ddl
from rostrum.sources.filesystem import Folder
from rostrum.sources.workspace import materialize, write_tables


class ResumableScrape:
    """A scrape that writes one folder per run, with its new ``records`` and a ``rescrape`` list of failed URLs.

    Both tables are committed atomically, and a run resumes from the stored list alone. A URL that has produced
    records is never retried, so no record is stored twice.
    """

    def __init__(self, folder: Folder, fields: Fields = STATEMENT_FIELDS):
        self.folder = folder
        self.fields = fields

    def runs(self) -> list[str]:
        """Return the folder names of the completed runs, oldest first."""
        return [name for name in self.folder.children() if name.startswith("run-")]

    def start(self, queue: DataFrame, fetches: DataFrame) -> None:
        """Run the initial scrape over the distinct URLs in ``queue``."""
        self._run(1, queue.select("url").dropna().distinct(), fetches)

    def resume(self, fetches: DataFrame) -> None:
        """Start a new run that retries the failed URLs."""
        self._run(len(self.runs()) + 1, self.still_failing().select("url"), fetches)

    def records(self) -> DataFrame:
        """Return the records from all runs, each with its source ``run`` and ``fetch_id``."""
        columns = {
            "url": "string",
            "run": "int",
            "fetch_id": "bigint",
            "record_no": "int",
        }
        return self._read(
            "records",
            self.runs(),
            to_ddl({**columns, **dict.fromkeys(self.fields, "string")}),
        )

    def still_failing(self) -> DataFrame:
        """Return the URLs that still have no records, with their ``status`` from the latest run."""
        return self._read("rescrape", self.runs()[-1:], "url string, status string")

    def progress(self) -> DataFrame:
        """Return each URL's successful run (``done_in``), ``fetch_id`` and ``n_records``; nulls and 0 if none."""
        grouped_records = self.records().groupBy(
            "url", col("run").alias("done_in"), "fetch_id"
        )
        failed_urls = self.still_failing().select("url", lit(0).alias("n_records"))
        return grouped_records.agg(
            count("*").cast("int").alias("n_records")
        ).unionByName(failed_urls, allowMissingColumns=True)

    def _read(self, table: str, runs: list[str], schema: str) -> DataFrame:
        if not runs:
            raise ValueError(f"No scrape has been started in {self.folder.path}")
        return self.folder.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{run}/{table}" for run in runs)
        )

    def _run(self, run_number: int, urls: DataFrame, fetches: DataFrame) -> None:
        scraped = materialize(
            scrape_urls(urls, prefilter_fetches(fetches, urls), self.fields)
        )
        with self.folder.staging() as staging_dir:
            write_tables(
                staging_dir,
                records=explode_records(scraped, self.fields).withColumn(
                    "run", lit(run_number)
                ),
                rescrape=scraped.filter(col("status") != "ok").select("url", "status"),
            )
            staging_dir.move_to(self.folder / f"run-{run_number:06d}")
