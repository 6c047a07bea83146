"""Personal data in texts, and the terms that would still reveal it.

Patterns find emails, IP addresses, card numbers and phone numbers. Removing
only these can leave words that stand for them: a name that occurs wherever one
address does identifies it. Following information-theoretic sanitisation, the
words of the documents with a finding are weighed by how much of its information they
disclose: their pointwise mutual information over the whole corpus, as a share
of the finding's own information content. Terms above a threshold are
generalised, those that disclose nearly everything are removed, wherever they
stand in a document with the finding.

All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import stored

# In Java's syntax. A match may start inside a run of its first character class
# only where the one before ended (\G), so long runs are read once.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to be tried.
_SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words end at white space, without the punctuation next to it. Short ones must look like names.
_SPACE = r"\x20\x09-\x0D"
_BREAK = rf"(?:(?<!\p{{P}})\p{{P}}++)?[{_SPACE}]++\p{{P}}*+"
_TERM = rf"^(?:[^{_SPACE}0-9@]{{4,40}}|[\p{{Lu}}\p{{Lo}}][^{_SPACE}0-9@]{{0,2}})$"

MIN_DOCUMENTS = 3
CHUNK = 256
GENERALISE, REMOVE = 0.8, 0.95


def _places(text: Column, pattern: str | Column, sign: str = "") -> Column:
    """Start, end (code points) and text of each match, in order.

    Matches are placed in chunks, each from where the one before ends: adding to one
    long array would copy it for every match.
    """
    found = F.when(F.contains(text, F.lit(sign)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(F.length(g).cast("long").alias("gap"), f.alias("found")))
    chunks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(CHUNK)), lambda at: F.slice(pairs, at, CHUNK))
    none = F.expr("cast(array() as array<struct<start: long, end: long, value: string>>)")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("out"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["found"])
        one = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(one)).alias("out"))

    def join(done: Column, chunk: Column) -> Column:
        placed = F.struct(done["at"].alias("from"), chunk["out"].alias("out"))
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.concat(done["chunks"], F.array(placed)).alias("chunks"))

    placed = F.transform(chunks, lambda chunk: F.aggregate(chunk, start, step))
    no_chunks = F.expr("cast(array() as array<struct<from: long, out: array<struct<start: long, end: long, value: string>>>>)")
    joined = F.aggregate(placed, F.struct(F.lit(0).cast("long").alias("at"), no_chunks.alias("chunks")), join, lambda done: done["chunks"])
    moved = lambda chunk: F.transform(chunk["out"], lambda s: F.struct(
        (s["start"] + chunk["from"]).alias("start"), (s["end"] + chunk["from"]).alias("end"), s["value"].alias("value")
    ))
    return F.coalesce(F.when(F.size(found) > 0, F.flatten(F.transform(joined, moved))), none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _entity(span: Column) -> Column:
    """What a finding stands for, however it is spelled."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    plain_ip = F.regexp_replace(span["value"], r"(?<![0-9])0+(?=[0-9])", "")
    value = F.when(span["kind"] == "email", F.lower(span["value"])).when(span["kind"] == "ip", plain_ip).otherwise(digits)
    return F.concat_ws(":", span["kind"], value)


def _checked(rank: int, kind: str) -> Column:
    """The valid matches of one kind, with what orders and names them."""
    named = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))
    return F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), named)


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in whole texts, with the terms that disclose it.

    Returns a row per input row: the id, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (digest of these spans as ``kind:start:end``,
    joined by commas), ``spans`` (all spans, written alike) and ``found``, the
    same spans as an array. Positions are in code points, ends exclusive. Terms
    have the kinds ``generalise`` and ``remove``.

    Spellings of a finding count as one: the case of an email, the spaces in a number.
    A term is a word of 4 to 40 characters, or a shorter one that starts with a
    capital or a letter without case; it has no digits or ``@``. It needs three
    documents that hold both it and the finding, at any distance. All its mentions
    are marked in documents with the finding, but for those inside a finding;
    texts without personal data get no spans. Null and empty texts have none. Rows without an id or repeating one
    are read like any others. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kinds = list(PATTERNS)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", *(_places(F.col("text"), p, _SIGNS[k]).alias(k) for k, p in PATTERNS.items()))
    rows = rows.select("id", "text", F.array_sort(F.concat(*(_checked(i, k) for i, k in enumerate(kinds)))).alias("base"))

    rows = rows.select("id", "base", F.when(F.size("base") > 0, F.col("text")).alias("text"))
    found = stored(rows.withColumn("row", F.monotonically_increasing_id()), "private-data")
    total = float(found.count())

    words = lambda text: F.explode(F.array_distinct(F.split(F.concat(F.lit(" "), text, F.lit(" ")), _BREAK))).alias("term")
    corpus = docs.select(words(F.col(text_column))).select(F.xxhash64("term").alias("hash")).groupBy("hash").agg(F.count("*").alias("n_term"))
    holders = found.select("row", F.explode(F.array_distinct(F.transform("base", _entity))).alias("entity"))
    entities = holders.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= MIN_DOCUMENTS)
    # A term in more documents than this can't disclose enough, even if it is in all that hold the finding.
    most = total * F.pow(F.col("n_entity") / (total + 1), F.lit(GENERALISE)) * (1 + 1e-9)
    holders = stored(holders.join(entities.withColumn("most", most), "entity"), "private-data-holders")
    highest = holders.agg(F.max("most")).first()[0] or 0.0
    rare = corpus.where(F.col("n_term").between(MIN_DOCUMENTS, highest))
    held = found.join(holders.select("row").distinct(), "row", "left_semi").select("row", words(F.col("text"))).where(F.col("term").rlike(_TERM))
    held = stored(held.withColumn("hash", F.xxhash64("term")).join(rare, "hash").drop("hash"), "private-data-words")

    pairs = holders.join(held, "row").where("n_term <= most").groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_both"))
    disclosed = F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity"))) / F.log((total + 1) / F.col("n_entity"))
    telling = pairs.where(F.col("n_both") >= MIN_DOCUMENTS).withColumn("share", disclosed).where(F.col("share") >= GENERALISE)
    telling = telling.select("entity", "term", F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("kind"))
    marked = holders.join(telling, "entity").join(held.select("row", "term"), ["row", "term"]).groupBy("row", "term").agg(F.max("kind").alias("kind"))
    marked = marked.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds"))

    spelled = F.array_join(F.transform(F.map_keys("kinds"), lambda t: F.regexp_replace(t, r"([^\p{L}])", r"\\$1")), "|")
    edge = rf"[{_SPACE}\p{{P}}]"
    mention = F.concat(F.lit(f"(?<={edge})(?:"), spelled, F.lit(f")(?={edge})"))
    placed = lambda s: F.struct(
        (s["start"] - 1).alias("start"), F.lit(len(kinds)).alias("rank"), (s["end"] - 1).alias("end"),
        F.element_at("kinds", s["value"]).alias("kind"), F.lit(None).cast("string").alias("value"),
    )
    mentions = F.transform(_places(F.concat(F.lit(" "), F.col("text"), F.lit(" ")), mention), placed)
    apart = lambda s: ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    added = found.join(marked, "row").select("row", F.filter(mentions, apart).alias("added"))
    out = found.drop("text").join(added, "row", "left")
    every = F.array_sort(F.concat("base", F.coalesce("added", F.expr("slice(base, 1, 0)"))))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == F.lit(k))).cast("long").alias(f"n_{k}")
    return out.select(
        F.col("id").alias(id_column), *map(count, kinds), F.sha2(_spelled(F.col("base")), 256).alias("base_sha256"),
        _spelled(every).alias("spans"), every.alias("found"),
    )
