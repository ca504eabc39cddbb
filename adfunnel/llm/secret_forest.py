"""Secret scanning: candidates by pattern, false positives removed by a random forest.

A candidate is a value assigned to a credential's name, whatever it looks like, or
a long run of key-like characters with a digit in it. The forest judges its length,
the changes between character classes, how much of it common words cover, the
document's path, and the words around it. It learns from the labelled findings of
``labelled_findings`` and those that a caller adds, so a document's result does not
depend on other documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled_findings import COMMON_WORDS, FINDINGS
from .text import read_documents, written

#: Words that make a name that of a credential.
NAME = r"(?i:token|secret|passw(?:or)?d|pwd|passphrase|api.?key|access.?key|private.?key|credential|auth(?:orization)?|bearer)s?(?![a-z])"
#: What stands between a name and its value.
SIGN = r"[\"'`\]]*+\s*+[:=]"
#: A credential's name of any length, up to the value assigned to it. The first look ahead passes over most words.
ASSIGNED = rf"(?<![\w\-])(?=(?:\w++\s)?[\w\-]++{SIGN})(?=[\w\-]*?{NAME})(?:(?i:api|access|private)\s)?[\w\-]++{SIGN}=?>?\s*+(?:(?i:bearer|basic)\s)?+"
#: A quoted value ends at its closing quote, any other at white space, without the punctuation before it.
VALUES = [rf"{q}[^\n{q}][^\n]*?(?<!\\)(?={q})" for q in "\"'`"] + [r"[\"'`]?+(?![\"'`])\S*[^\s,;.)\]}\"'`]"]
KEY_LIKE = r"[A-Za-z0-9+/_\-]"
#: A run that is itself a credential's name with an assignment is left to the pattern above.
LONG_RUN = rf"(?<!{KEY_LIKE})(?={KEY_LIKE}{{16}})(?=[A-Za-z+/_\-]*+[0-9])(?!(?={KEY_LIKE}++{SIGN}){KEY_LIKE}*?{NAME}){KEY_LIKE}++={{0,2}}"
CANDIDATE = f"{ASSIGNED}(?:{'|'.join(VALUES)})|{LONG_RUN}"
#: The part of a match that stays when its value is redacted.
LEAD = rf"^{ASSIGNED}[\"'`]?"
#: Values that name no credential: types, blanks to fill in, and code that fetches the value.
NO_VALUE = r"^(?i:true|false|none|null|nil|undefined|string|str|text|required|optional|yes|no)$|^[$<{%]|^[A-Za-z_][\w.]*[(\[]"
#: Characters kept on each side of a candidate.
AROUND = 48
CREDENTIAL_WORDS = r"(?i)(token|secret|passw(or)?d|passwd|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
HARMLESS_WORDS = r"(?i)(sha-?1|sha-?256|md5|digest|checksum|commit|revision|uuid|card|account|invoice|phone|isbn)"
PLACEHOLDER_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
#: Findings of each label that the forest learns from, at most, if a caller adds some.
LEARN_FROM = 10_000
REDACTED = "<secret>"


def find_candidates(docs: DataFrame, text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """``docs`` as ``row`` structs with one row per candidate: its number in the text, its value, and what surrounds it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    cut = docs.select(
        F.struct(*others, F.lit(0).alias("_")).alias("row"), F.xxhash64(*hashable(docs, text_col), text).alias("key"), path.alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("matches"), F.split(text, CANDIDATE).alias("between"),
    ).where(F.size("matches") > 0)
    near = lambda m, i: F.struct(m.alias("match"), F.right(F.get("between", i), F.lit(AROUND)).alias("ahead"), F.left(F.get("between", i + 1), F.lit(AROUND)).alias("after"))
    one = cut.select("row", "key", "path", F.posexplode(F.transform("matches", near)).alias("number", "c")).select("row", "key", "path", "number", "c.*", lead("c.match").alias("lead"))
    value, before = F.expr("substring(match, char_length(lead) + 1)"), F.right(F.concat("ahead", "lead"), F.lit(AROUND))
    return one.select("row", "key", "path", "number", value.alias("value"), before.alias("before"), "after", (F.col("lead") != "").alias("named"))


def lead(match: Column | str) -> Column:
    """The name, sign and opening quote ahead of a match's value; empty for a run that stands alone."""
    return F.regexp_extract(match, LEAD, 0)


def hashable(docs: DataFrame, text_col: str) -> list[Column]:
    """The columns besides the text that tell rows apart; those that hold maps cannot be hashed."""
    return [F.col(f"`{f.name}`") for f in docs.schema if f.name != text_col and "map<" not in f.dataType.simpleString()]


def features(value: Column, before: Column, after: Column, path: Column, named: Column) -> dict[str, Column]:
    """What the forest sees of a finding."""
    size = F.char_length(value)
    left = lambda pattern: F.char_length(F.regexp_replace(value, pattern, "")) / size
    flag = lambda c: c.cast("double")
    return {
        "length": size.cast("double"),
        "changes": F.regexp_count(value, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]")) / size,
        "digits": left("[^0-9]+"),
        "capitals": left("[^A-Z]+"),
        "signs": left("[A-Za-z0-9]+"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - left(f"(?i)({'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))})"),
        "named": flag(named),
        "number": flag(value.rlike(r"^[0-9\-]+$")),
        "words": F.size(F.split(value, r"\s+")).cast("double"),
        "quoted": flag(before.rlike(r"[\"'`]$") & after.rlike(r"^[\"'`]")),
        "credential_word": flag(before.rlike(CREDENTIAL_WORDS)),
        "harmless_word": flag(before.rlike(HARMLESS_WORDS)),
        "no_value": flag(value.rlike(NO_VALUE)),
        "prose": flag(in_prose(value, before, after)),
        "placeholder_path": flag(path.rlike(PLACEHOLDER_PATHS)),
    }


def in_prose(value: Column, before: Column, after: Column) -> Column:
    """Whether a value is an unquoted word that a sentence goes on from."""
    return value.rlike(r"^[A-Za-z]+$") & ~before.rlike(r"[\"'`]$") & after.rlike(r"^,? [a-z]+\b(?!\s*[:=])")


def labelled_findings(spark: SparkSession) -> DataFrame:
    """The library's own labelled findings, as ``find_candidates`` gives them, with ``label``."""
    labels, paths, texts = zip(*(line.split(" ", 2) for line in FINDINGS))
    # From an Arrow table Spark makes rows without starting Python workers for them.
    docs = spark.createDataFrame(pa.table({"label": list(map(float, labels)), "source": paths, "text": texts}))
    return find_candidates(docs).select("value", "before", "after", "path", "named", "row.label")


def judge_findings(found: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``found`` with ``probability`` and ``is_secret``.

    ``labelled`` adds findings to learn from: the columns of ``find_candidates`` and a label, 0 or 1.
    """
    columns = ["value", "before", "after", "path", "named"]
    seen = features(*(F.col(c) for c in columns))
    sample = labelled_findings(found.sparkSession)
    if labelled is not None:
        part = lambda label: labelled.where(F.col("label") == label).orderBy(F.xxhash64("value", "before")).limit(LEARN_FROM)
        sample = sample.union(part(1).union(part(0)).select(*columns, F.col("label").cast("double")))
    assemble = VectorAssembler(inputCols=list(seen), outputCol="features")
    sample = written(sample.select("label", *[c.alias(n) for n, c in seen.items()]).coalesce(1), "labelled-findings")
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, seed=11, labelCol="label").fit(assemble.transform(sample))
    judged = forest.transform(assemble.transform(found.select(F.struct("*").alias("finding"), *[c.alias(n) for n, c in seen.items()])))
    return judged.select("finding.*", vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret"))


def redact_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in their texts replaced; every document and column stays.

    Null and empty texts stay as they are; an empty table gives an empty result.
    """
    found = written(find_candidates(docs, text_col, path_col).drop("row"), "findings")
    secrets = judge_findings(found, labelled).where("is_secret").groupBy("key").agg(F.collect_set("number").alias("numbers"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"), F.xxhash64(*hashable(docs, text_col), text).alias("key"))
    matches, between = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE)
    parts = F.zip_with(between, F.transform(matches, lambda m, i: F.when(F.array_contains("numbers", i), F.concat(lead(m), F.lit(REDACTED))).otherwise(m)), lambda b, v: F.concat(b, F.coalesce(v, F.lit(""))))
    cleaned = F.when(F.col("numbers").isNull(), F.col("row")[text_col]).otherwise(F.array_join(parts, ""))
    return rows.join(secrets, "key", "left").select(*[cleaned.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def run_secret_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with the forest's verdict."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    found = written(find_candidates(docs), "findings")
    return judge_findings(found).select(F.col("row.doc_id").alias("doc_id"), "number", "value", "probability", "is_secret")
