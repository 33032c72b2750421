"""Object keys, URIs and partition locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.utc import date_parts, utc_date, utc_hhmmss


def path_part(path: Column, name: str) -> Column:
    """Value of the first path segment starting with `<name>=`; NULL when there is none.

    The value runs from the first '=' to the next '=' or the segment's end and is not
    validated or padded. A segment such as 'fiscalyear=' does not count for 'year'.
    """
    pattern = rf"(?:^|/){name}=([^/=]*)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def strict_path_part(path: Column, name: str) -> Column:
    """Like `path_part` but fails the query when the segment is absent."""
    pattern = rf"(?:^|/){name}=([^/=]*)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1)).otherwise(
        F.raise_error(F.concat(F.lit(f"no {name}= segment in path: "), F.coalesce(path, F.lit("NULL"))))
    )


def object_uri_split(uri: Column) -> tuple[Column, Column]:
    """Bucket and key of an object URI: every 's3://' removed, then split at the first '/'.

    With no '/', the bucket is the whole text and the key is NULL.
    """
    bare = F.replace(uri, F.lit("s3://"), F.lit(""))
    slash = F.instr(bare, "/")
    bucket = F.when(slash > 0, F.substring_index(bare, "/", 1)).otherwise(bare)
    key = F.when(slash > 0, bare.substr(slash + 1, F.length(bare)))
    return bucket, key


def normalise_root(root: str) -> str:
    """A table root with its trailing slashes reduced to exactly one."""
    return root.rstrip("/") + "/"


def partition_location(root: str, year: Column, month: Column, day: Column, ticker: Column) -> Column:
    """Location of a refined leaf: `<root>YYYY/MM/DD/TICKER/`, values used as stored."""
    return F.concat(F.lit(normalise_root(root)), F.concat_ws("/", year, month, day, ticker), F.lit("/"))


def raw_object_key(base_dir: Column, written_at: Column) -> Column:
    """Dated key and timestamped file name of a raw snapshot written at `written_at` (UTC).

    `<base>/year=YYYY/month=MM/day=DD/tickers_data_YYYYMMDD_HHMMSS.parquet`; NULL when
    the base or the time is NULL.
    """
    y, m, d = date_parts(utc_date(written_at))
    hms = utc_hhmmss(written_at)
    return F.concat(
        base_dir, F.lit("/year="), y, F.lit("/month="), m, F.lit("/day="), d,
        F.lit("/tickers_data_"), y, m, d, F.lit("_"), hms, F.lit(".parquet"),
    )


def form_decode(text: Column) -> Column:
    """Form-decode notification text: '+' is a space, %XX escapes are UTF-8 bytes.

    Text that does not decode cleanly (a stray '%', bytes that are not UTF-8) is kept as received.
    """
    decoded = F.try_url_decode(text)
    invalid = F.contains(decoded, F.lit("\ufffd")) & ~F.contains(F.upper(text), F.lit("%EF%BF%BD"))
    return F.when(decoded.isNotNull() & ~invalid, decoded).otherwise(text)
