"""Finding benchmark questions in documents, even with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders. Windows of
template words are joined by a hash that also covers which slots hold the same value: where the
question repeats a value, the document must repeat one too, and where values differ, so must they.

Everything is a DataFrame expression that runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import WORD_SEPARATORS, stored, table

WINDOW = 8
#: So many windows in common show a copy: with eight words each, a passage of thirteen words.
COPIED_WINDOWS = 6
#: A window needs so many words of its own for its names and numbers to be free.
OWN_WORDS = 3
#: Items with fewer words are not looked for: they would be found in any text with those words.
SHORTEST = 3
#: Up to so many windows of the benchmark are sent to all executors (some 40 bytes each).
BROADCAST_ROWS = 2_000_000

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm|cm|m|km|in|ft|mi|inch|inches|foot|feet|yard|yards|mile|miles|meter|meters|metre|metres|"
    "mg|g|kg|lb|lbs|oz|gram|grams|kilogram|kilograms|pound|pounds|ounce|ounces|ton|tons|"
    "ml|l|liter|liters|litre|litres|gallon|gallons|s|sec|min|h|hr|second|seconds|minute|minutes|"
    "hour|hours|day|days|week|weeks|month|months|year|years|dollar|dollars|euro|euros|cent|cents|percent"
)
#: The patterns replace parts of single words, so that words and template words stay in step.
NUMBERS = r"[0-9]+(?:[.,:/][0-9]+)*"
UNITS_AFTER = rf"(?<=>[ \t-\r])(?:{UNITS})(?![\p{{L}}<])"
#: Words that often begin a sentence and are no names. Any other word with a capital is taken for one,
#: wherever it stands, so that a passage has the same template in every text.
OPENERS = (
    "a|an|the|this|that|these|those|i|you|he|she|it|we|they|my|your|his|her|its|our|their|who|whom|whose|what|which|"
    "when|where|why|how|if|unless|while|because|since|although|though|whereas|as|so|but|and|or|nor|yet|then|there|here|"
    "now|next|first|second|third|last|finally|later|also|thus|hence|therefore|however|in|on|at|by|for|from|to|of|off|"
    "with|without|within|after|before|during|until|between|among|under|over|above|below|into|through|about|against|"
    "along|across|is|are|was|were|be|do|does|did|has|have|had|can|could|should|would|must|shall|not|no|none|yes|"
    "all|any|both|each|either|every|few|half|many|more|most|much|neither|only|other|others|another|several|some|such|"
    "one|two|three|four|five|six|seven|eight|nine|ten|once|twice|today|yesterday|tomorrow|let|suppose|assume|consider|"
    "given|find|calculate|compute|determine|solve|show|prove|give|write|choose|select|name|list|explain|describe|"
    "question|answer|everyone|everybody|someone|somebody|nobody|nothing|everything|something|people"
)
NAMES = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}>-])(?!(?i:{OPENERS})(?![\p{{L}}-]))\p{{Lu}}[\p{{L}}'-]*"


def template(text: Column) -> Column:
    """The template of a text."""
    measured = F.regexp_replace(F.regexp_replace(text, NUMBERS, NUMBER), UNITS_AFTER, UNIT)
    return F.lower(F.regexp_replace(F.when(text.rlike("[0-9]"), measured).otherwise(text), NAMES, NAME))


def words(text: Column) -> Column:
    """The words of a text as an array."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), WORD_SEPARATORS)


def template_windows(texts: DataFrame, window: int, shorter: list[int] | None = None) -> DataFrame:
    """``id``, ``at`` (from 0) and ``key`` of each window of template words in ``texts`` (id, text).

    Windows of the sizes ``shorter`` are added. Without that list, a text with fewer words than a
    window is one window.

    The key also covers which slots of the window hold the same value: each is linked to the last one
    before it that does.
    """
    split = texts.select("id", "text", words(template(F.col("text"))).alias("parts"))
    value = F.transform(
        F.arrays_zip(words(F.col("text")).alias("plain"), F.col("parts")),
        lambda w: F.when(w["parts"].contains("<"), F.lower(w["plain"])),
    )
    has_slots = F.exists("parts", lambda part: part.contains("<"))
    split = split.select(
        "id", F.transform("parts", lambda part: F.xxhash64(part)).alias("parts"), F.when(has_slots, value).alias("slots"),
        # A bit for each word, set where it is a slot, in a byte of its own.
        F.array_join(F.transform("parts", lambda part: F.when(part.contains("<"), "\x01").otherwise("\x00")), "").cast("binary").alias("marks"),
    )

    def link(value: Column, at: Column) -> Column:
        before = F.slice("slots", F.greatest(at + 2 - window, F.lit(1)), F.least(at, F.lit(window - 1)))
        return F.when(value.isNotNull(), F.nullif(F.array_position(F.reverse(before), value), F.lit(0)))

    split = split.select("id", "parts", "slots", "marks", F.transform("slots", link).alias("links"))

    def key(at: Column, size: Column) -> Column:
        links = F.slice("links", at, size)
        # Nulls leave no trace in a hash, so each link tells its place too.
        inside = F.transform(links, lambda back, i: F.when(back <= i, back + i * window))
        # Few windows have a link, and looking for one is much cheaper than comparing them.
        linked = F.exists(links, lambda back: back.isNotNull())
        # With few words of its own, a window stands for one passage only if its values count as well.
        few = F.col("slots").isNotNull() & (F.bitmap_count(F.substring("marks", at, size)) > size - OWN_WORDS)
        return F.xxhash64(F.slice("parts", at, size), F.when(linked, inside), F.when(few, F.slice("slots", at, size)))

    def windows(size: Column) -> Column:
        places = F.when(F.size("parts") >= size, F.sequence(F.lit(1), F.size("parts") - size + 1))
        places = F.coalesce(places, F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct((at - 1).alias("at"), key(at, size).alias("key")))

    if shorter is None:
        found = windows(F.least(F.size("parts"), F.lit(window)))
    else:
        found = F.concat(*[windows(F.lit(size)) for size in [window, *shorter]])
    # A plain explode would make Spark compute the keys twice, first to see if there are any.
    return split.select("id", F.explode_outer(found).alias("found")).select("id", "found.at", "found.key")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
    shortest: int = SHORTEST,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item: a row for each such pair.

    Returns ``id``, ``item_id``, ``n_windows`` (different windows in common) and ``first_word``,
    where they begin in the document. ``benchmark`` has ``item_id`` and ``text``. An item with fewer
    words than a window is looked for as a whole, and one with fewer than ``shortest`` not at all.
    Null or empty texts match nothing. Other columns are ignored.
    """

    given = benchmark.select(F.col("item_id").alias("id"), "text").where(F.col("text").rlike(r"[^ \t-\r]"))
    length = F.size(words(F.col("text")))
    given = given.where(length >= shortest)
    shorter = sorted(r[0] for r in given.select(length).where(length < window).distinct().collect())
    items = template_windows(given, window).where("key is not null").select(F.col("id").alias("item_id"), "key").distinct()
    sizes = items.groupBy("item_id").agg(F.count("*").alias("item_windows"))
    # Copies in lower case show no names.
    lower = template_windows(given.withColumn("text", F.lower("text")), window).where("key is not null")
    items = items.union(lower.select("id", "key")).distinct().join(sizes, "item_id")
    items = stored(items, "benchmark")
    keys = items.select("key").distinct()
    if items.count() <= BROADCAST_ROWS:
        items, keys = F.broadcast(items), F.broadcast(keys)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Windows that many items share meet those items only once per document.
    held = template_windows(texts, window, shorter).join(keys, "key").groupBy("id", "key").agg(F.min("at").alias("at"))
    found = held.join(items, "key").groupBy("id", "item_id", "item_windows").agg(
        F.count_distinct("key").alias("n_windows"), F.min("at").alias("first_word")
    )
    return found.where(F.col("n_windows") >= F.least("item_windows", F.lit(COPIED_WINDOWS))).drop("item_windows")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with passages of the benchmark, and which items they are from."""
    found = contaminated(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
