"""Finding known licence texts by digest.

A text is brought to a canonical form (lower case, copyright statements and a title line
removed, equivalent spellings unified, punctuation dropped) and its digest is hash-joined with those of
known licences. Texts are looked up entire: the whole document, for licence files, and
each of its lines, for the notices that works carry.

A null or empty text matches nothing; neither do lines that are only a copyright
line. Repeated rows count as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.license_texts import known_digests, known_licenses
from quotelake.llm.text import texts
from quotelake.tables import read_table

#: A statement of holder and year, not terms: a line of its own, or what stands before the terms on their line.
TERMS = r"permission\s+(?:is\s+hereby|to\s+use)|redistribution\s+and\s+use|(?:licen[cs]ed|released|distributed|available)\s+under"
COPYRIGHT_LINE = (r"(?m)^[^\n\p{L}\p{N}(©]*(?:copyright\s+(?:\(c\)|©|\d{4})|\(c\)\s*\d{4}|©|all rights reserved)"
                  rf"[^\n]*?(?:(?={TERMS})|$)")

#: A first line that only names the licence, in canonical form.
TITLE = r"^(?:[\p{L}\p{N}]+ ){0,5}(?:license|bsd)(?: (?:mit|isc|0bsd))?$"

#: Spellings that mean the same in a licence, as (pattern, replacement) over lower-case text.
EQUIVALENT_SPELLINGS = [
    (r"licenc", "licens"),
    (r"is(e[ds]?|ing|ation)\b", "iz$1"),
    (r"\b(fav|hon|lab|behavi)our", "$1or"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
]


def canonical_lines(text: Column) -> Column:
    """Each line's lower-case words, with copyright lines, punctuation and spelling variants taken out; empty lines go."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, replacement in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, pattern, replacement)
    lines = F.transform(F.split(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def without_title(lines: Column) -> Column:
    """The lines after one that only names the licence; people write that line in many ways, or not at all."""
    return F.when((F.size(lines) > 1) & F.get(lines, 0).rlike(TITLE), F.slice(lines, 2, F.size(lines))).otherwise(lines)


def license_digests(licenses: DataFrame) -> DataFrame:
    """(license_id, digest) of a (license_id, text) table, each once."""
    return (licenses.select("license_id", F.array_join(without_title(canonical_lines(F.col("text"))), " ").alias("canonical")).where("canonical <> ''")
            .select("license_id", F.sha2("canonical", 256).alias("digest")).distinct())


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, license_id, scope, occurrences): scope is `document` or `line`.

    The known digests are a join side whose size Spark knows, so it is broadcast when
    small and shuffled when a caller's collection of licences is large.
    """
    if licenses is None:
        spark = docs.sparkSession
        known = license_digests(spark.createDataFrame(known_licenses(), "license_id string, text string")).union(
            spark.createDataFrame(known_digests(), "license_id string, digest string"))
    else:
        known = license_digests(licenses)
    rows = texts(docs, id_col, text_col).select("doc_id", canonical_lines(F.col("text")).alias("lines")).where("size(lines) > 0")
    # A document of one line is the document scope's; its line would only repeat it. Digests given ready-made cover the title.
    whole = F.transform(F.array_distinct(F.array(F.array_join("lines", " "), F.array_join(without_title(F.col("lines")), " "))),
                        lambda text: F.struct(F.lit("document").alias("scope"), text.alias("canonical")))
    each = F.when(F.size("lines") > 1, F.transform("lines", lambda line: F.struct(F.lit("line").alias("scope"), line.alias("canonical"))))
    units = rows.select("doc_id", F.explode(F.concat(whole, F.coalesce(each, F.array()))).alias("unit"))
    digests = units.select("doc_id", "unit.scope", F.sha2("unit.canonical", 256).alias("digest"))
    return (digests.join(known, "digest")
            .groupBy("doc_id", "license_id", "scope").agg(F.count(F.lit(1)).alias("occurrences")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are, or carry, a known licence."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
