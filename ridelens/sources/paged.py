"""Bulk load from a limit/offset endpoint, one page per Spark task.

The endpoint serves CSV pages: a header line and up to ``page_size`` rows
starting at a row offset, ordered by request time.  The driver only finds
where the data ends, with a logarithmic number of single-page probes; the
pages themselves are fetched on executors, each task reading one page.
An empty or header-only page marks the end of the data.  Rows without the
declared number of fields are kept aside as JSON text, not dropped.
"""

import csv
import http.client
import io
import itertools
import json
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.parsing import any_timestamp
from ..operators.messages import type_trip_text
from ..schemas import TRIP_COLUMNS

FORMAT_NAME = "paged_csv"
ATTEMPTS = 4
RETRY_SECONDS = 0.5


def _first_lines(url: str, timeout: float, n_lines: int | None = None) -> list[str]:
    """The lines of a page, or its first non-blank ones; a failed request is tried again before it fails the job."""
    for attempt in range(ATTEMPTS):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                stream = io.TextIOWrapper(r, encoding="utf-8", newline="")
                if n_lines is None:
                    return list(stream)
                return list(itertools.islice((line for line in stream if line.strip()), n_lines))
        except urllib.error.HTTPError as e:
            if e.code in (404, 410) or attempt == ATTEMPTS - 1:
                raise
        except (OSError, http.client.HTTPException) as e:
            if _no_such_file(e) or attempt == ATTEMPTS - 1:
                raise
        time.sleep(RETRY_SECONDS * 2 ** attempt)
    raise AssertionError("unreachable")


def _no_such_file(e: Exception) -> bool:
    return isinstance(e, FileNotFoundError) or isinstance(getattr(e, "reason", None), FileNotFoundError)


def fetch_page(url_template: str, limit: int, offset: int, timeout: float = 60.0) -> list[list[str]]:
    """Data rows of one page (header dropped).  A page that cannot be read is an error, never an empty one."""
    lines = _first_lines(url_template.format(limit=limit, offset=offset), timeout)
    return [row for row in csv.reader(lines) if row][1:]


def page_has_rows(url_template: str, offset: int, timeout: float = 60.0) -> bool:
    """Whether the page at ``offset`` holds a data row: asks for one row and
    reads no further than the first line after the header.  A page that the
    server says does not exist holds none; any other failure is an error."""
    try:
        return len(_first_lines(url_template.format(limit=1, offset=offset), timeout, n_lines=2)) == 2
    except urllib.error.HTTPError as e:
        if e.code in (404, 410):
            return False
        raise
    except OSError as e:
        if _no_such_file(e):
            return False
        raise


MAX_PAGE_NUMBER = 1 << 40


def find_end(url_template: str, page_size: int, start: int) -> int:
    """Row offset of the first empty page at or after ``start``: gallop over
    page numbers, then bisect, probing one row per page on the driver.

    A URL without ``{offset}`` names a single file: one page.  An endpoint
    that never runs out of rows is an error, not a truncated read."""
    if "{offset}" not in url_template:
        return start + page_size if page_has_rows(url_template, start) else start

    def has_rows(k):
        return page_has_rows(url_template, start + k * page_size)
    if not has_rows(0):
        return start
    lo, hi = 0, 1
    while has_rows(hi):
        lo, hi = hi, hi * 2
        if hi > MAX_PAGE_NUMBER:
            raise RuntimeError(f"endpoint {url_template} does not end; does it honour the offset?")
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if has_rows(mid):
            lo = mid
        else:
            hi = mid
    return start + hi * page_size


class _Page(InputPartition):
    def __init__(self, offset: int):
        self.offset = offset


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "500000"))
        self.start = int(options.get("start", "0"))
        stop = options.get("stop")
        self.stop = int(stop) if stop is not None else find_end(self.url, self.page_size, self.start)
        self.n_fields = len(schema.fields) - 2

    def partitions(self):
        if "{offset}" not in self.url:
            return [_Page(self.start)] if self.stop > self.start else []
        return [_Page(o) for o in range(self.start, self.stop, self.page_size)]

    def read(self, partition):
        for row in fetch_page(self.url, self.page_size, partition.offset):
            if len(row) == self.n_fields:
                yield (partition.offset, *[v if v != "" else None for v in row], None)
            else:
                yield (partition.offset, *[None] * self.n_fields, json.dumps(row, ensure_ascii=False))


class PagedCsvDataSource(DataSource):
    """``spark.read.format("paged_csv")`` with options ``url`` (a template
    with ``{limit}`` and ``{offset}``), ``page_size``, ``start`` and optional
    ``stop``.  Rows: the page's row offset, the 24 trip fields as text, and
    ``bad_row``, the fields of a row that does not have 24."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return "page_offset bigint, " + ", ".join(f"{c} string" for c in [*TRIP_COLUMNS, "bad_row"])

    def reader(self, schema):
        return _PagedReader(self.options, schema)


def read_paged_text(spark: SparkSession, url: str, page_size: int = 500_000, start: int = 0,
                    stop: int | None = None) -> DataFrame:
    """Rows of a limit/offset endpoint as text, one page per task; ``bad_row`` is set on those to keep aside."""
    spark.dataSource.register(PagedCsvDataSource)
    r = (spark.read.format(FORMAT_NAME).option("url", url).option("page_size", str(page_size))
         .option("start", str(start)))
    if stop is not None:
        r = r.option("stop", str(stop))
    return r.load()


def typed_rows(rows: DataFrame) -> DataFrame:
    """The typed trips among rows of ``read_paged_text``."""
    return type_trip_text(rows.where("bad_row IS NULL"), keep=["page_offset"], timestamp_parser=any_timestamp)


def bad_rows(rows: DataFrame) -> DataFrame:
    """Rows without 24 fields: their page's offset and their fields as a JSON array."""
    return rows.where("bad_row IS NOT NULL").select("page_offset", "bad_row")


def read_paged(spark: SparkSession, url: str, page_size: int = 500_000, start: int = 0,
               stop: int | None = None) -> DataFrame:
    """Typed trips from a limit/offset endpoint, one page per task."""
    return typed_rows(read_paged_text(spark, url, page_size, start, stop))
