"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Notices are matched by cosine similarity between sparse TF-IDF vectors of passages and templates.
A term's document frequency is the number of licences that use it, so discriminative terms get the
highest weights and a file's own licence does not depend on the rest of the corpus.
"""

import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldmill.llm.frames import document_key, store, store_and_clean_up
from yieldmill.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from yieldmill.operators.skew import look_up

MAX_TEMPLATE_CHARACTERS = 10_000_000

# Distinguish licence notices from passages that merely contain a word such as "MIT" or "Apache".
LICENSE_KEYWORDS = (
    *("licen", "copyright", "rights reserved", "public domain"),
    *("released under", "distributed under"),
    *("creative commons", "cc by", "cc-by", "cc0", "gpl"),
)

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
_TERM = r"\p{L}[\p{L}\d]*|\d+(?:\.\d+)?"
_SENTENCE_END = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
_BLANK_LINE = r"\n[ \t\r]*\n"
_COMMENT = r"(?m)/\*(?s:.*?)(?:\*/|\z)|(?:^[ \t]*(?:#|//|--|;|%).*\R?)++"


def scan_licenses(
    files: DataFrame,
    id_col: str = "file_id",
    path_col: str = "path",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_similarity: float = 0.7,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each row's id, ``path``, ``own_license`` and effective ``license``.

    Every comment block, paragraph and sentence in the text is compared with the templates. Licence
    files (``LICENSE``, ``COPYING``, etc.) are also compared as a whole. Among passages that reach
    ``min_similarity``, the one with the largest overlap determines ``own_license``. A file with no
    match inherits the ``license`` of the nearest enclosing folder with a recognised licence file.
    ``license_path`` is the file the licence came from, and ``similarity`` is its cosine similarity.
    Ties resolve to the last licence in alphabetical order.

    Licence files are always scored. In other files, a passage must contain one of the keywords in
    ``cues`` (case-insensitive). Versioned identifiers, such as ``Apache-2.0``, also count as
    keywords. A template containing none of the ``cues`` adds its words of six or more letters as
    keywords, or all its words if none is that long. An empty keyword matches every passage.

    Paths are ``/``-separated and must start with a prefix that identifies the repository. A null
    or empty text has no licence of its own, and a null path inherits none. Results are null when
    no licence is found. Duplicate rows are preserved. Other columns are ignored.
    """
    rows = files.select(
        # Include the path in the key because it determines whether the text is scored as a whole.
        document_key(id_col, text_col)
        .withField("place", F.xxhash64(path_col))
        .alias("key"),
        F.col(path_col).alias("path"),
        F.col(text_col).alias("text"),
    )
    match_licenses = partial(
        _match_file_licenses,
        rows,
        templates,
        min_similarity,
        _expand_keywords(cues, templates),
    )
    notices = store_and_clean_up(rows.sparkSession, match_licenses)
    folder = F.slice(F.split("path", "/"), 1, F.array_size(F.split("path", "/")) - 1)
    file_folders = rows.select(
        "key", "path", F.array_remove(folder, "").alias("folder")
    )
    scanned = store(file_folders.join(notices, "key", "left"))
    folder_counts = store(
        scanned.filter(F.col("folder").isNotNull()).groupBy("folder").count()
    )
    inherited = _nearest_license_files(scanned, folder_counts.select("folder"))
    own_match = F.when(F.col("own").isNotNull(), F.struct("own", "path"))
    return (
        look_up(scanned, inherited, "folder", ["key"], folder_counts, "left")
        .withColumn("source", F.coalesce(own_match, "inherited"))
        .select(
            F.col("key.id").alias(id_col),
            "path",
            F.col("own.license").alias("own_license"),
            "source.own.license",
            "source.own.similarity",
            F.col("source.path").alias("license_path"),
        )
    )


def _nearest_license_files(scanned: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the best licence file in each folder, or in its nearest ancestor that has one."""
    license_files = (
        scanned.filter(F.col("path").rlike(_LICENSE_FILE) & F.col("own").isNotNull())
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max(F.struct("own", "path")).alias("file"))
    )
    ancestors = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("folder")))
    )
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, "depth"))
    return (
        look_up(ancestors, license_files, "ancestor", ["folder"])
        .groupBy("folder")
        .agg(F.max_by("file", "depth").alias("inherited"))
    )


def _match_file_licenses(
    rows: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_similarity: float,
    cues: Sequence[str],
) -> DataFrame:
    """Return the ``key`` and best licence match (``own``) of each file that has a match."""

    def has_keyword(text: Column) -> Column:
        return _contains_any(text, cues)

    is_license_file = F.col("path").rlike(_LICENSE_FILE)

    def is_candidate(text: Column) -> Column:
        return is_license_file | has_keyword(text)

    text = F.col("text")
    cleaned_text = F.when(has_keyword(text), text).otherwise(
        _remove_acronym_homonyms(text, templates)
    )
    segments = F.concat(
        F.array(F.when(is_license_file, text)),
        F.regexp_extract_all("text", F.lit(_COMMENT), 0),
        F.split("text", _BLANK_LINE),
        F.split("text", _SENTENCE_END),
    )
    passages = store(
        rows.filter(is_candidate(text))
        .select(
            "key",
            F.explode(F.array_distinct(F.filter(segments, is_candidate))).alias("text"),
        )
        .withColumn("text", cleaned_text)
        .withColumn("passage", F.md5("text"))
    )
    # Deduplicate before scoring, since the same header can appear in thousands of files.
    unique_passages = passages.groupBy("passage").agg(F.first("text").alias("text"))
    matches = _match_best_templates(unique_passages, templates).filter(
        F.col("match.similarity") >= min_similarity
    )
    return (
        look_up(passages.drop("text"), matches, "passage", ["key"])
        .groupBy("key")
        .agg(F.max("match").alias("own"))
    )


def _expand_keywords(
    cues: Sequence[str], templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Return ``cues`` plus versioned licence ids and words from templates no keyword matches."""
    keywords = {keyword.lower() for keyword in cues}
    versioned_ids = {
        t.license.lower() for t in templates if re.search(r"-\d", t.license)
    }
    id_variants = versioned_ids | {name.replace("-", " ", 1) for name in versioned_ids}
    extra_keywords = {
        name for name in id_variants if not any(kw in name for kw in keywords)
    }
    for text in (template.text.lower() for template in templates):
        if not any(kw in text for kw in keywords):
            extra_keywords.update(
                re.findall(r"\w{6,}", text) or re.findall(r"\w+", text)
            )
    return sorted(keywords | extra_keywords)


def _remove_acronym_homonyms(
    text: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    """Remove case variants of licence acronyms (e.g. German "mit"), except in one-word texts."""
    acronyms = "|".join(
        sorted({t.license for t in templates if re.fullmatch("[A-Z]+", t.license)})
    )
    if not acronyms:
        return text
    cleaned_text = F.regexp_replace(
        text, rf"(?U)\b(?!(?:{acronyms})\b)(?i:{acronyms})\b", ""
    )
    return F.when(text.rlike(r"^\s*\w+\s*$"), text).otherwise(cleaned_text)


def _contains_any(text: Column, cues: Sequence[str]) -> Column:
    """Check for any keyword, wrapping the text in an array so it is lowercased only once."""

    def contains_keyword(lower_text: Column) -> Column:
        return F.exists(
            F.lit(list(cues)), lambda keyword: F.contains(lower_text, keyword)
        )

    return F.exists(F.array(F.lower(text)), contains_keyword)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)
    return (
        texts.select(*keys, F.explode(terms).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _idf(licenses_with_term: Column, templates: Sequence[LicenseTemplate]) -> Column:
    return F.log1p(
        len({template.license for template in templates}) / licenses_with_term
    )


def _inverted_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Map each template ``term`` to its ``idf`` and ``postings`` with L2-normalised weights."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    table = pa.Table.from_pylist(
        [{"template": i, **t._asdict()} for i, t in enumerate(templates)]
    )
    terms = _term_frequencies(
        spark.createDataFrame(table).coalesce(1), "template", "license", "grants"
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return (
        terms.withColumn("idf", _idf(licenses_with_term, templates))
        .withColumn("unit", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "grants", "unit")).alias(
                "postings"
            )
        )
    )


def _match_best_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each passage's most similar template as a ``match`` struct that sorts by strength."""
    index = F.broadcast(store(_inverted_index(passages.sparkSession, templates)))
    # Out-of-vocabulary terms, such as author names, get a neutral IDF.
    idf = F.coalesce("idf", F.lit(1.0))
    weighted = _term_frequencies(passages, "passage").join(index, "term", "left")
    weighted = weighted.select(
        "passage", "postings", (F.col("tf") * idf).alias("weight")
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("passage")))
    scored = (
        weighted.withColumn("norm", norm)
        .select("passage", "norm", "weight", F.inline("postings"))
        .groupBy("passage", "template", "license", "grants")
        .agg(
            F.sum(F.col("weight") * F.col("unit")).alias("overlap"),
            F.max("norm").alias("norm"),
        )
        .withColumn("similarity", F.round(F.col("overlap") / F.col("norm"), 6))
    )
    match = F.struct(
        "grants", F.round("overlap", 6).alias("overlap"), "similarity", "license"
    )
    best_match = F.max_by(match, F.struct("similarity", "license", "template"))
    return scored.groupBy("passage").agg(best_match.alias("match"))
