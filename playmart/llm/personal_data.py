"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. The words of the same texts are then weighed by information content: a
word that occurs mostly together with one such value reveals it even after the
value itself is gone, so it is treated as personal data too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored

# Possessive runs and look-behinds keep long texts linear; the matches are the
# leftmost non-overlapping ones of the plain patterns. Card runs of fewer than
# 12 digits are skipped here and longer ones checked below.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][ -]?){12})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
BROADCAST_ROWS = 2_000_000
IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _passes_luhn(digits: Column) -> Column:
    """True if the weighted digit sum of a card number is a multiple of 10."""
    backwards = F.reverse(digits)

    def weight(at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(at % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, at: done + weight(at))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _key(doc_id: Column, text: Column) -> Column:
    """Key of a document; equal texts share all of it but the last part."""
    return F.concat_ws(":", F.xxhash64(text), F.hash(text), F.xxhash64(doc_id))


def _keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, key); rows equal in id and text share a key."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return documents.select(F.col(id_col).alias("doc_id"), text.alias("text"), _key(F.col(id_col), text).alias("key"))


def _matches(texts: DataFrame, patterns: dict[str, str | Column]) -> DataFrame:
    """(key, kind, at, start, end, value) of every match.

    Splitting a text at the matches gives the stretches between them, whose
    lengths add up to the positions, counted in code points from 0.
    """
    found = texts.withColumns({
        f"_{kind}": F.when(F.contains("text", F.lit(NEEDED.get(kind, ""))),
                           F.regexp_extract_all("text", pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0)))
        for kind, pattern in patterns.items()})
    found = found.where(" or ".join(f"size(_{kind}) > 0" for kind in patterns)).dropDuplicates(["key"])

    def matched(kind: str, between: Column) -> Column:
        """One struct per match, with the length of the stretch before it."""
        rows = F.transform(f"_{kind}", lambda value, at: F.struct(
            F.lit(kind).alias("kind"), at.alias("at"), value.alias("value"), F.length(F.get(between, at)).alias("gap")))
        return F.when(F.size(f"_{kind}") > 0, rows).otherwise(F.array())

    found = found.withColumns({f"_between_{kind}": F.when(F.size(f"_{kind}") > 0, F.split("text", pattern, -1))
                               for kind, pattern in patterns.items()})
    whole = Window.partitionBy("key", "kind").orderBy("at")
    return (found.select("key", F.explode(F.concat(*(matched(kind, F.col(f"_between_{kind}")) for kind in patterns))).alias("row"))
            .select("key", "row.*")
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(whole))
            .withColumn("start", F.col("end") - F.length("value")))


def base_matches(texts: DataFrame) -> DataFrame:
    """Valid e-mail addresses, IP addresses, cards and phone numbers in ``_keyed`` texts."""
    valid = F.lit(False)
    for kind in PATTERNS:
        valid = valid | ((F.col("kind") == kind) & _valid(kind, F.col("value")))
    return _matches(texts, PATTERNS).where(valid)


def revealing_terms(texts: DataFrame, matches: DataFrame, threshold: float = 0.8, support: int = 3) -> DataFrame:
    """(key, pattern): for texts naming a protected value, the words that reveal it.

    A word t in texts with value e discloses PMI(t, e) / IC(e) of it: 1 if t
    occurs with e only, 0 if independently. Words at ``threshold`` or more are
    returned, if ``support`` texts hold both, wherever they stand there. All counts are of different texts, so copies
    of a document neither prove nor hide anything.
    """
    def words(text: str | Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))

    same = F.substring_index("key", ":", 2).alias("same")
    text_hash = F.xxhash64("text").alias("text_hash")
    copies = stored(texts.groupBy(text_hash).agg(F.count("*").alias("n_copies")).where("n_copies > 1"), "copies")
    copied, extra = copies.agg(F.count("*"), F.sum(F.col("n_copies") - 1)).first()
    total = float(texts.count() - (extra or 0))
    if copied <= BROADCAST_ROWS:  # spares a shuffle of all words
        copies = F.broadcast(copies)

    near = stored(matches.select("key", same, "value").distinct(), "values")
    named = near.select("same", "value").distinct()
    # Values that stand in the same texts have the same revealing words, so they are weighed once.
    recurring = (named.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("same")).alias("values"))
                 .where((F.col("n_value") >= support) & (F.col("n_value") < total)))
    named = stored(named.join(recurring, "value").select("same", "values", "n_value").distinct(), "values")

    known = (texts.select(text_hash, words("text").alias("words")).join(copies, "text_hash", "left")
             .select(F.explode("words").alias("term"), (1 / F.coalesce("n_copies", F.lit(1))).alias("part"))
             .groupBy("term").agg(F.round(F.sum("part")).alias("n_term")).where(F.col("n_term") >= support))

    def disclosed(n_both: Column) -> Column:
        """Whether a word in ``n_both`` of the value's texts reaches the threshold."""
        return (F.log(n_both * total / (F.col("n_term") * F.col("n_value")))
                >= threshold * F.log(total / F.col("n_value")) - 1e-9)

    most = named.groupBy("same").agg(F.max("n_value").alias("n_value"))
    spoken = (texts.select(same, "text").join(most, "same").dropDuplicates(["same"])
              .withColumn("words", words("text"))
              .withColumn("outside", words(F.regexp_replace("text", PATTERNS["email"], " ")))
              .select("same", "n_value", F.inline(F.concat(
                  F.transform("outside", lambda word: F.struct(word.alias("term"), F.lit(True).alias("free"))),
                  F.transform(F.array_except("words", "outside"), lambda word: F.struct(word.alias("term"), F.lit(False).alias("free")))))))
    # Words too frequent to reveal even a value they always stand with are left out first.
    spoken = stored(spoken.join(known, "term").where(disclosed(F.col("n_value"))).select("same", "term", "free", "n_term"), "terms")
    pairs = spoken.join(named, "same").where(disclosed(F.col("n_value")))
    telling = (pairs.groupBy("values", "n_value", "term", "n_term").agg(F.count("*").alias("n_both"))
               .where((F.col("n_both") >= support) & disclosed(F.col("n_both"))).select("values", "n_value", "term"))
    # Words that a text holds only inside addresses go with the addresses.
    patterns = pairs.where("free").join(telling, ["values", "n_value", "term"]).groupBy("same").agg(
        F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"),
                 F.lit(r")(?![\p{L}\p{N}])")).alias("pattern"))
    return near.select("key", "same").distinct().join(patterns, "same").select("key", "pattern")


def _replaced(kind: str, between: Column) -> Column:
    """The text again, from what lies between the matches and the matches' kind."""
    return F.array_join(F.zip_with(between, F.col("_values"), lambda gap, value: F.concat(
        gap, F.when(value.isNull(), F.lit("")).when(_valid(kind, value), F.lit(f"[{kind.upper()}]")).otherwise(value))), "")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, key, found) for every document; ``found`` lists (start, rank, kind, end).

    Positions are code points, the end exclusive; ``rank`` orders kinds:
    email, ip, card, phone, term. Null and empty texts have an empty list.
    Repeated rows and null ids are kept, each with its own result.
    """
    texts = _keyed(documents, id_col, text_col)
    matches = stored(base_matches(texts), "matches")
    terms = stored(revealing_terms(texts, matches), "terms")
    hidden = _matches(texts.join(terms, "key"), {"term": F.col("pattern")})
    kinds = [*PATTERNS, "term"]
    spans = (matches.select("key", "kind", "start", "end").unionByName(hidden.select("key", "kind", "start", "end"))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                 "start", F.array_position(F.lit(kinds), F.col("kind")).alias("rank"), "kind", "end"))).alias("found")))
    return (texts.select("doc_id", "key").join(spans, "key", "left")
            .withColumn("found", F.coalesce("found", F.array().cast(spans.schema["found"].dataType))))


def remove_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with personal data replaced by its kind, such as ``[EMAIL]``.

    Words that reveal a protected value are generalised to ``[TERM]`` in the
    texts that name it, after the values: a word changed inside an address
    would leave the rest of the address unrecognised. Null texts stay null;
    other columns are unchanged.
    """
    texts = _keyed(documents, id_col, text_col)
    matches = stored(base_matches(texts), "matches")
    terms = stored(revealing_terms(texts, matches), "terms").withColumnsRenamed({"key": "_key", "pattern": "_pattern"})
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    clean = (documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), _key(F.col(id_col), text).alias("_key"))
             .join(terms, "_key", "left"))
    for kind, pattern in PATTERNS.items():
        values, between = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
        clean = clean.withColumn("_values", F.when(F.contains("text", F.lit(NEEDED.get(kind, ""))), values))
        clean = clean.withColumn("text", F.when(F.size("_values") > 0, _replaced(kind, between)).otherwise(F.col("text")))
    outside = F.concat(F.lit(rf"(?<!\[(?=(?:{'|'.join(PATTERNS).upper()})\]))"), F.col("_pattern"))
    clean = clean.withColumn("text", F.when(F.col("_pattern").isNull(), F.col("text"))
                             .otherwise(F.regexp_replace("text", outside, F.lit("[TERM]"))))
    return clean.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))
