"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Texts are normalized to *templates*: lowercase words, with typed placeholders for the parameters. Sliding
windows (n-grams) of the templates are joined on their hashes. Aligned windows are then checked for
consistent substitutions: a reparameterised question replaces every occurrence of a value with the same new one.

Uses only built-in Spark functions. The texts are scanned once, and only windows that pass the
benchmark's Bloom filter are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from grainhouse.llm.rows import select_id_and_text
from grainhouse.sources.scratch import materialize

# The benchmark is broadcast only as a Bloom filter of at most this many 64-bit cells, regardless of its size.
# With ten million indexed windows, the false positive rate is about 1%.
FILTER_CELLS = 1 << 21

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and currency. Entries in `_UNIT_NAMES` also match with a plural "s".
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
_UNIT_FORMS = "mm cm m km inch inches foot feet ft mph kph mg g kg oz lb lbs ml l sec min h hr hrs usd eur yen percent"
UNIT_WORDS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS.split()]

# Words that are often capitalised at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    a after all also an and are as at because before but by calculate can compute did do does during each every explain
    find for from given he her his how if in is it its let my no not now of on or our she since so solve suppose that
    the their then there these they this those to was we what when where which while who why will with you your
""".split()

# A window with fewer non-placeholder words is too generic as a template, so its words must match exactly.
_MIN_FIXED_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_run: int = 13,
    min_coverage: float = 0.7,
    max_conflict_ratio: float = 0.1,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Matching windows of `window_size` words at the same relative offset form an alignment, which is discarded
    if its ratio of inconsistent substitutions to slots exceeds `max_conflict_ratio`. A document matches an item
    if one alignment covers at least `min_run` words, or all together cover at least `min_coverage` of the item.

    Returns `doc_id`, `item_id`, `matched_words`, `coverage` and whether the item was `reparameterised`.
    Case and punctuation are ignored. Null texts and texts shorter than a window never match, and
    duplicate rows are counted once.
    """
    index = _build_benchmark_index(benchmark, window_size)
    windows = _explode_windows(
        _to_templates(select_id_and_text(docs)), window_size
    ).select("doc_id", "at", "key", "words")
    hits = _apply_bloom_filter(windows, index).join(index, "key")
    alignments = _aggregate_alignments(hits, window_size).filter(
        col("conflicts") <= max_conflict_ratio * col("slots")
    )
    matches = (
        alignments.withColumn("run", F.size("covered"))
        .withColumn("word", explode("covered"))
        .groupBy("doc_id", "item_id", "item", "item_length")
        .agg(
            F.size(collect_set("word")).alias("matched_words"),
            F.max("run").alias("run"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item_length"))
    )
    meets_threshold = (col("run") >= min_run) | (col("coverage") >= min_coverage)
    return matches.filter(meets_threshold).select(
        "doc_id", "item_id", "matched_words", "coverage", "reparameterised"
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, its match count `n_items` and its highest-coverage match.

    Rows with a null id are never flagged.
    """
    best_match = F.max(
        struct("coverage", "matched_words", "item_id", "reparameterised")
    ).alias("best")
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id", col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
        )
        .fillna(
            {
                "n_items": 0,
                "coverage": 0.0,
                "matched_words": 0,
                "reparameterised": False,
            }
        )
    )


def _to_templates(df: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase `words` and their `template`."""
    raw_words = regexp_extract_all(
        "text", lit(r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}"), 0
    )
    return (
        df.withColumn("written", raw_words)
        .withColumn("words", transform("written", lambda word: lower(word)))
        .withColumn("template", zip_with("written", "words", _normalize_word))
        .drop("text", "written")
    )


def _normalize_word(written: Column, word: Column) -> Column:
    starts_with_digit = word < ":"
    is_mixed_case = (written != word) & (written != upper(written))
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), "<number>")
        .when(word.isin(UNIT_WORDS), "<unit>")
        .when(is_mixed_case & ~word.isin(SENTENCE_OPENERS), "<name>")
        .otherwise(word)
    )


def _explode_windows(templates: DataFrame, size: int) -> DataFrame:
    """Return one row per sliding window, with its 1-based position `at`, `words`, `template` and join `key`."""
    num_windows = F.size("template") - size + 1
    start = col("at")
    words = F.slice("words", start, size)
    template = F.slice("template", start, size)
    num_fixed_words = sum(
        (~element_at("template", start + i).startswith("<")).cast("int")
        for i in range(size)
    )
    join_key = xxhash64(
        when(num_fixed_words >= _MIN_FIXED_WORDS, template).otherwise(words)
    )
    window_starts = templates.withColumn(
        "at", explode(when(num_windows > 0, sequence(lit(1), num_windows)))
    )
    return window_starts.withColumns(
        {"key": join_key, "words": words, "template": template}
    )


def _build_benchmark_index(benchmark: DataFrame, size: int) -> DataFrame:
    """Index the windows of all items. Each item is also indexed in lowercase to match copies with uncapitalised names."""
    case_variants = explode(array("text", lower("text"))).alias("text")
    items = _to_templates(
        benchmark.select("item_id", xxhash64("text").alias("item"), case_variants)
    )
    windows = _explode_windows(items.withColumn("item_length", F.size("words")), size)
    item_windows = windows.withColumnsRenamed({"at": "item_at", "words": "item_words"})
    return materialize(item_windows.distinct())


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `windows` whose key is in `index`, plus a few false positives. Each key sets four bits in one cell."""
    cell_id = pmod("key", lit(FILTER_CELLS))
    key_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in (34, 40, 46, 52)
        )
    )
    bloom_filter = index.groupBy(cell_id.alias("cell")).agg(
        bit_or(key_mask).alias("set_bits")
    )
    all_bits_set = col("set_bits").bitwiseAND(key_mask) == key_mask
    return windows.join(
        broadcast(bloom_filter), (cell_id == col("cell")) & all_bits_set, "left_semi"
    )


def _aggregate_alignments(hits: DataFrame, size: int) -> DataFrame:
    """Group hits by relative offset, computing the item's `covered` word positions, distinct `slots` and `conflicts`.

    A conflict occurs when one item value maps to two document values, or two item names map to the same name.
    """
    substitutions = F.filter(
        arrays_zip("template", "item_words", "words"),
        lambda x: x["template"].startswith("<"),
    )
    alignments = hits.groupBy(
        "doc_id", "item_id", "item", "item_length", col("at") - col("item_at")
    ).agg(
        array_distinct(
            flatten(collect_set(sequence("item_at", col("item_at") + size - 1)))
        ).alias("covered"),
        array_distinct(flatten(collect_set(substitutions))).alias("fills"),
    )
    num_slots = F.size(array_distinct("fills.item_words"))
    name_substitutions = F.filter("fills", lambda x: x["template"] == "<name>")
    num_name_collisions = F.size(name_substitutions) - F.size(
        array_distinct(name_substitutions["words"])
    )
    return alignments.withColumns(
        {
            "slots": num_slots,
            "conflicts": F.size("fills") - num_slots + num_name_collisions,
            "reparameterised": col("fills.item_words") != col("fills.words"),
        }
    )
