"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A passage can match a template only if their sizes are close and it contains most of the template's bigrams. A single
pass over all texts finds the few candidates, and only those are split into passages and compared.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.llm.license_templates import TEMPLATES
from gridseries.llm.scratch import store, store_for_join
from gridseries.llm.tables import join_results

# The template bigrams are broadcast, so their size is capped. The full SPDX list has about five million characters.
MAX_TEMPLATE_CHARS = 8_000_000

# A line containing only whitespace and comment markers ends a paragraph.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%!-]*+\n"
_SENTENCE_END = r"[.!?]\s"
# Patterns that split a text into paragraphs, sentences, and the sentences within each line.
_BREAKS = (
    _PARAGRAPH_BREAK,
    rf"{_SENTENCE_END}|{_PARAGRAPH_BREAK}",
    rf"{_SENTENCE_END}|\n",
)
# Maximum consecutive non-matching lines within a template span, such as blank lines or the copyright holder's name.
_MAX_INTERRUPTION = 2
# Matches the copyright years and holder, which vary between copies, up to the end of the sentence or line.
_COPYRIGHT_STATEMENT = r"(?:copyright|©)[ (c)©]{0,8}\d{4}[^.\n]*"
# Tolerance so that rounding errors do not exclude a passage that lies exactly on a bound.
_EPSILON = 1e-9


def _normalised(text: Column | str) -> Column:
    without_copyright = F.regexp_replace(F.lower(text), _COPYRIGHT_STATEMENT, "")
    return F.replace(
        F.replace(without_copyright, F.lit("licenc"), F.lit("licens")),
        F.lit("https:"),
        F.lit("http:"),
    )


def _words(normalised: Column | str) -> Column:
    return F.array_remove(F.split(normalised, r"[^\p{L}\p{N}]+"), "")


def _explode_distinct_bigrams(passages: DataFrame) -> DataFrame:
    """Explode each normalised ``passage`` into one row per distinct ``bigram``, with the bigram count as ``size``."""
    bigrams_expr = "array_distinct(transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word)))"
    bigram_sets = passages.withColumn("words", _words("passage")).withColumn(
        "bigrams", F.expr(bigrams_expr)
    )
    # With a nullable size or a plain explode, Spark would recompute each set just to filter on it.
    with_size = bigram_sets.withColumn(
        "size", F.coalesce(F.array_size("bigrams"), F.lit(0))
    )
    return with_size.withColumn("bigram", F.explode_outer("bigrams")).drop(
        "passage", "words", "bigrams"
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return each template's bigrams, with the minimum and maximum size of a passage that can match it.

    A matching passage shares at least ``smallest`` bigrams, so it must contain a signature bigram (marked ``telling``).
    Any choice of signature bigrams would be exact; the longest are used because they are the rarest in prose.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    exploded_templates = F.posexplode(
        F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    )
    templates_df = spark.range(1, numPartitions=1).select(
        exploded_templates.alias("template", "pair")
    )
    tokenized = templates_df.withColumns(
        {"license": F.get("pair", 0), "words": _words(_normalised(F.get("pair", 1)))}
    )
    word_pairs = F.inline(
        F.arrays_zip("words", F.slice("words", 2, F.array_size("words")))
    ).alias("word", "next")
    bigrams = (
        tokenized.select("*", word_pairs)
        .filter("next IS NOT NULL")
        .withColumn("bigram", F.xxhash64("word", "next"))
    )
    distinct_bigrams = bigrams.groupBy("template", "license", "bigram").agg(
        F.expr("max(length(word || next)) AS letters")
    )
    template_window = Window.partitionBy("template")
    size = F.count("*").over(template_window)
    ratio = min_dice / (2 - min_dice)
    min_size = F.ceil(size * ratio - _EPSILON)
    return distinct_bigrams.select(
        "template",
        "license",
        "bigram",
        size.alias("template_size"),
        min_size.alias("smallest"),
        F.floor(size / ratio + _EPSILON).alias("largest"),
        (
            F.row_number().over(template_window.orderBy(F.desc("letters"), "bigram"))
            <= size - min_size + 1
        ).alias("telling"),
    )


def _text_key() -> Column:
    return F.struct(F.unhex(F.sha2("text", 256)).alias("digest"))


def _find_candidate_texts(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``key`` and normalised text (``whole``) of each distinct text that contains a signature bigram.

    The filter runs during the scan, so no other text is shuffled. Its IN list is bounded by ``MAX_TEMPLATE_CHARS``.
    """
    signature_bigrams = [
        bigram
        for (bigram,) in index.filter("telling").select("bigram").distinct().collect()
    ]

    def has_signature_bigram(words: Column) -> Column:
        next_words = F.slice(words, 2, F.array_size(words))
        return F.array_contains(
            F.transform(
                next_words,
                lambda word, i: F.xxhash64(words[i], word).isin(signature_bigrams),
            ),
            True,
        )

    # Passing the words as a lambda argument makes Spark split the text once rather than once per bigram.
    candidates = (
        docs.filter(
            F.exists(F.array(_words(_normalised("text"))), has_signature_bigram)
        )
        .select("text")
        .distinct()
    )
    return store(
        candidates.select(_text_key().alias("key"), _normalised("text").alias("whole"))
    )


def _find_template_spans(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Find each text's multi-line spans, from ``first`` to ``last``, that consist mostly of template bigrams."""
    lines = texts.select(
        "key", F.posexplode_outer(F.split("whole", "\n")).alias("line", "passage")
    )
    matched_bigrams = _explode_distinct_bigrams(lines).join(
        F.broadcast(index), "bigram", "left_semi"
    )
    matched_lines = (
        matched_bigrams.groupBy("key", "line", "size")
        .count()
        .filter("2 * count >= size")
    )
    line_numbers = matched_lines.groupBy("key").agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )

    def build_boundary_expr(offset: int) -> str:
        return f"filter(lines, (line, i) -> nvl(abs(get(lines, i + {offset}) - line) > {_MAX_INTERRUPTION + 1}, true))"

    spans_expr = f"zip_with({build_boundary_expr(-1)}, {build_boundary_expr(1)}, (a, b) -> named_struct('first', a, 'last', b))"
    return line_numbers.selectExpr(
        "key", f"filter({spans_expr}, run -> run.last > run.first) AS runs"
    )


def _extract_passages(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return each text's distinct passages, indexed by ``part``: full text, lines, paragraphs, sentences and spans."""
    with_spans = texts.join(
        _find_template_spans(texts, index), "key", "left"
    ).withColumn("lines", F.split("whole", "\n"))
    span_texts_expr = "transform(nvl(runs, array()), r -> array_join(slice(lines, r.first + 1, r.last - r.first + 1), ' '))"
    passages = F.concat(
        F.array("whole"),
        "lines",
        *(F.split("whole", pattern) for pattern in _BREAKS),
        F.expr(span_texts_expr),
    )
    return with_spans.select(
        "key", F.posexplode_outer(F.array_distinct(passages)).alias("part", "passage")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``licenses`` to every row: each ``license`` matched by a passage, with its ``dice`` score, best first.

    ``templates`` are (identifier, text) pairs. A passage is the full text, a paragraph, a line, a sentence or a span of
    lines that quote the templates, ignoring case, punctuation and copyright statements. Each passage is matched to its
    most similar template if it scores at least ``min_dice``; ties go to the smaller identifier. Texts of any length
    are scanned in full, and null or empty texts have no licences. Duplicate texts are compared once and get identical
    results. All other columns are preserved, and empty input gives empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least Dice coefficient must lie above 0 and up to 1")
    index = store(_build_template_index(docs.sparkSession, templates, min_dice))
    bigrams = _explode_distinct_bigrams(
        _extract_passages(_find_candidate_texts(docs, index), index)
    )
    shared_bigrams = bigrams.join(F.broadcast(index), "bigram").filter(
        "size BETWEEN smallest AND largest"
    )
    overlaps = shared_bigrams.groupBy(
        "key", "part", "size", "template", "license", "template_size"
    ).count()
    scored = overlaps.withColumn(
        "dice", 2 * F.col("count") / (F.col("size") + F.col("template_size"))
    )
    sort_key = F.struct((-F.col("dice")).alias("rank"), "license")
    matches = scored.filter(F.col("dice") >= min_dice - _EPSILON)
    best_per_passage = matches.groupBy("key", "part").agg(
        F.min(sort_key).alias("match")
    )
    best_per_license = best_per_passage.groupBy("key", "match.license").agg(
        F.min("match").alias("match")
    )
    sorted_licenses_expr = "transform(sort_array(collect_list(match)), m -> named_struct('license', m.license, 'dice', -m.rank))"
    results = best_per_license.groupBy("key").agg(
        F.expr(sorted_licenses_expr).alias("licenses")
    )
    results = store_for_join(results, 128 + 2 * F.octet_length(F.to_json("licenses")))
    return join_results(docs, _text_key(), results).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )
