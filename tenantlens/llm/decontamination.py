"""Benchmark contamination detection that is robust to changed numbers, names and units.

Documents and benchmark items are normalized to templates, with typed placeholders for numbers,
names and units. Sliding windows (n-grams) of the templates are joined on their hash. An item's
matches at the same offset form an alignment, which is accepted if its substitutions are consistent:
for example, every "Tom" in the item maps to "Ann" in the passage.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.tables import (
    DOCUMENT_KEY,
    select_with_document_key,
    settle,
    anti_join_findings,
)
from tenantlens.operators.joins import join_on

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# Shape codes for placeholders. Any other token's shape is the hash of its lowercase form.
NUMBER, NAME, UNIT = 0, 1, 2

# Spelled-out numbers map to the same placeholder as digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % ° percent degree degrees
""".split()

# Broadcast the benchmark windows up to this size; above it, fall back to a shuffle join.
BROADCAST_BYTES = 256 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    max_conflict_rate: float = 0.2,
) -> DataFrame:
    """Find the items of `benchmark` (item_id, text) that occur in `docs` (doc_id, text).

    Return (doc_id, text_hash, item_id, matched_tokens, coverage, reparameterised) where matching
    windows of `window` tokens cover at least `min_tokens` tokens or a `min_coverage` fraction of an
    item. Matching ignores punctuation and whitespace, and tolerates a fully lowercased or
    uppercased passage. Verbatim windows always count. Other windows count only if their alignment
    maps names one-to-one. Numbers and units can be equal by chance, so up to `max_conflict_rate` of
    their substitutions may map a value to an additional replacement.

    Null text and text shorter than one window never match, since such a short match would be
    indistinguishable from chance. Duplicate rows count once, and other columns are ignored.
    """
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_hash"), "text")
    case_variants = items.withColumn(
        "text", F.explode(F.array("text", F.lower("text")))
    )
    item_windows = settle(
        _explode_windows(case_variants, window)
        .withColumnsRenamed(
            {"start": "item_start", "words": "item_words", "tokens": "item_tokens"}
        )
        .distinct()
    )
    row_bytes = F.octet_length(F.array_join("item_words", "")) + 24 * window + 128
    if (item_windows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        item_windows = F.broadcast(item_windows)
    matches = (
        _explode_windows(select_with_document_key(docs, "text"), window)
        .drop("shapes", "tokens")
        .join(item_windows, "window")
    )

    pair_keys = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]
    offset = F.col("offset")
    aligned_token = F.struct(
        (F.col("item_start") + offset).alias("position"),
        F.col("shapes")[offset].alias("shape"),
        F.col("item_words")[offset].alias("original"),
        F.col("words")[offset].alias("replacement"),
        (F.col("words") == F.col("item_words")).alias("verbatim"),
    )
    alignments = (
        matches.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(window - 1))))
        .groupBy(*pair_keys, (F.col("start") - F.col("item_start")).alias("shift"))
        .agg(F.collect_set(aligned_token).alias("aligned"))
        .withColumn("consistent", _is_consistent(F.col("aligned"), max_conflict_rate))
    )
    pair_coverage = (
        alignments.select(*pair_keys, "consistent", F.inline("aligned"))
        .where(F.col("consistent") | F.col("verbatim"))
        .groupBy(*pair_keys)
        .agg(
            F.size(F.collect_set("position")).alias("matched_tokens"),
            F.max(F.col("original") != F.col("replacement")).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
    )
    is_contaminated = (F.col("matched_tokens") >= min_tokens) | (
        F.col("coverage") >= min_coverage
    )
    return pair_coverage.where(is_contaminated).select(
        *DOCUMENT_KEY, "item_id", "matched_tokens", "coverage", "reparameterised"
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a `contaminated` flag, matched item count and top match for each row of `docs`.

    The top match is the item with the highest coverage, with ties broken by the smallest id. Its
    columns are null for uncontaminated documents.
    """
    match_columns = ["item_id", "matched_tokens", "coverage", "reparameterised"]
    top_match = F.min_by(
        F.struct(*match_columns), F.struct(-F.col("coverage"), *match_columns)
    )
    summary = matches.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("items"), top_match.alias("worst")
    )
    return join_on(
        select_with_document_key(docs), summary, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        "worst.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `docs` matched by `find_contamination`, leaving the rest unchanged."""
    return anti_join_findings(docs, find_contamination(docs, benchmark))


def _token_shape(token: Column, word: Column) -> Column:
    suffix = F.substr(token, F.lit(2))
    is_capitalised = (token != word) & (suffix != "") & (suffix == F.lower(suffix))
    return (
        F.when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when(is_capitalised, NAME)
        .otherwise(F.xxhash64(word))
    )


def _is_placeholder(shape: Column) -> Column:
    return shape.between(NUMBER, UNIT)


def _explode_windows(df: DataFrame, window: int) -> DataFrame:
    """Explode `text` into one row per sliding window, with its `start`, hash, `words` and `shapes`.

    A window of mostly placeholders would match any numeric table, so it is hashed verbatim.
    """
    passthrough_columns = [name for name in df.columns if name != "text"]
    templates = (
        df.withColumn("raw", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("raw", lambda token: F.lower(token)))
        .withColumn("shapes", F.zip_with("raw", "words", _token_shape))
    )
    num_tokens = F.size("words")
    start = F.col("start")
    starts = F.when(num_tokens >= window, F.sequence(F.lit(0), num_tokens - window))
    shapes = [F.col("shapes")[start + offset] for offset in range(window)]
    words = [F.col("words")[start + offset] for offset in range(window)]
    num_placeholders = reduce(
        add, (_is_placeholder(shape).cast("int") for shape in shapes)
    )
    window_hash = F.when(2 * num_placeholders <= window, F.xxhash64(*shapes)).otherwise(
        F.xxhash64(*words)
    )
    return templates.withColumn("start", F.explode(starts)).select(
        *passthrough_columns,
        "start",
        num_tokens.alias("tokens"),
        window_hash.alias("window"),
        F.array(*words).alias("words"),
        F.array(*shapes).alias("shapes"),
    )


def _is_consistent(aligned: Column, max_conflict_rate: float) -> Column:
    def count_distinct(tokens: Column, *fields: str) -> Column:
        values = F.transform(
            tokens, lambda token: F.concat_ws(" ", *(token[f] for f in fields))
        )
        return F.size(F.array_distinct(values))

    names = F.filter(aligned, lambda token: token["shape"] == NAME)
    num_name_pairs = count_distinct(names, "original", "replacement")
    is_one_to_one = num_name_pairs == F.least(
        count_distinct(names, "original"), count_distinct(names, "replacement")
    )

    quantities = F.filter(aligned, lambda token: token["shape"].isin(NUMBER, UNIT))
    num_substitutions = count_distinct(quantities, "original", "replacement")
    num_conflicts = num_substitutions - count_distinct(quantities, "original")
    return is_one_to_one & (num_conflicts <= max_conflict_rate * num_substitutions)
