"""Medicine lookup by typed text: exact resolution, type-ahead search and pattern search.

Substring search cannot use an equi-join directly, and comparing every term
with every medicine grows with the product of the two. Instead each medicine
name and id is cut into lower-cased n-grams of length 1 to 3, and a term is
joined to the medicines that contain one n-gram of it (the term itself when
it is 3 characters or shorter, else its rarest trigram). The substring or
pattern test then runs only on those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.text import clean, clean_lower
from dispensary.operators.numbering import with_position

GRAM = 3


def resolve_queries(requests: DataFrame, medicine: DataFrame) -> DataFrame:
    """Exact match of the trimmed, lower-cased query to name, id or 'name | id'.

    With several matches the lowest lower-cased name, then id, wins. Empty or
    unmatched queries give NULL. Each medicine contributes three keys, so the
    match is an equi-join.
    """
    keys = medicine.select(
        "medicine_id",
        F.explode(F.array(
            F.lower("medicine_name"), F.lower("medicine_id"),
            F.lower(F.concat_ws(" | ", "medicine_name", "medicine_id")),
        )).alias("_q"),
        F.lower("medicine_name").alias("_lname"),
    )
    best = keys.groupBy("_q").agg(F.min(F.struct("_lname", "medicine_id")).alias("_b"))
    q = requests.select("request_seq", clean_lower("medicine_query").alias("_q"))
    return q.join(best, "_q", "left").select(
        "request_seq", F.when(F.col("_q") != "", F.col("_b.medicine_id")).alias("resolved_id")
    )


def unresolved_terms(requests: DataFrame) -> DataFrame:
    """Distinct typed queries (NULL as empty) of posts whose picked medicine_id is empty."""
    return (
        requests.filter(clean("medicine_id") == "")
        .select(F.coalesce("medicine_query", F.lit("")).alias("term"))
        .distinct()
    )


def _grams(text: Column, lengths=(1, 2, 3)) -> Column:
    """All substrings of the given lengths, as an array (duplicates kept)."""
    def cut(n: int):
        return lambda i: F.substring(text, i, n)

    def whole(n: int):
        return lambda g: F.length(g) == n

    parts = []
    for n in lengths:
        # a text shorter than n yields a descending sequence; its pieces are dropped by length
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        parts.append(F.filter(F.transform(starts, cut(n)), whole(n)))
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, p)
    return out


def gram_index(medicine: DataFrame, *columns: str) -> DataFrame:
    """(gram, medicine_id, ``columns``) for every distinct lower-cased 1- to 3-gram of each name and id.

    A medicine has some 70 grams, so the index is far larger than the size of
    the catalog's files suggests: all tasks share in cutting it, and joins sort
    and merge it and never broadcast it.
    """
    tasks = medicine.sparkSession.sparkContext.defaultParallelism
    return medicine.select("medicine_id", "medicine_name", *columns).repartition(tasks, "medicine_id").select(
        "medicine_id", *columns,
        F.explode(F.array_distinct(F.concat(_grams(F.lower("medicine_name")), _grams(F.lower("medicine_id")))))
        .alias("gram"),
    ).hint("merge")


def _probe_gram(terms: DataFrame, key: str, index: DataFrame, literal: Column) -> DataFrame:
    """Pick one n-gram per term: the literal itself when short, else its rarest trigram."""
    freq = index.filter(F.length("gram") == GRAM).groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    short = terms.filter(F.length(literal) <= GRAM).withColumn("gram", literal)
    long_ = terms.filter(F.length(literal) > GRAM).select(
        "*", F.explode(F.array_distinct(_grams(literal, (GRAM,)))).alias("gram")
    )
    scored = long_.join(freq, "gram", "left").groupBy(key).agg(
        F.min_by("gram", F.coalesce("_df", F.lit(0))).alias("gram")
    )
    return short.select(key, "gram").unionByName(scored)


def search_medicines(terms: DataFrame, medicine: DataFrame, k: int = 20, empty_k: int = 12) -> DataFrame:
    """Type-ahead search for each raw term: first ``k`` medicines by lower-cased name, then id,
    whose lower-cased name or id contains the trimmed, lower-cased term literally.

    A term empty after trimming lists the first ``empty_k`` medicines.
    """
    t = terms.select("term", clean_lower("term").alias("_t"))
    keys = t.select("_t").distinct()
    index = gram_index(medicine)
    probes = _probe_gram(keys.filter(F.col("_t") != ""), "_t", index, F.col("_t"))
    named = medicine.select("medicine_id", "medicine_name", F.lower("medicine_name").alias("_lname")).hint("merge")
    cand = probes.join(index, "gram").join(named, "medicine_id").filter(
        F.col("_lname").contains(F.col("_t")) | F.lower("medicine_id").contains(F.col("_t"))
    )
    w = Window.partitionBy("_t").orderBy("_lname", "medicine_id")
    hits = cand.select("_t", "medicine_id", "medicine_name", F.row_number().over(w).alias("position")).filter(
        F.col("position") <= k
    )
    first = named.orderBy("_lname", "medicine_id").limit(empty_k).select(
        F.lit("").alias("_t"), "medicine_id", "medicine_name",
        F.row_number().over(Window.orderBy("_lname", "medicine_id")).alias("position"),
    )
    return t.join(hits.unionByName(first), "_t").select(
        "term", F.col("position").cast("int"), "medicine_id", "medicine_name"
    )


def _like_escape(term: Column) -> Column:
    """Make a backslash literal inside a LIKE pattern; '%' and '_' stay wildcards."""
    return F.replace(term, F.lit("\\"), F.lit("\\\\"))


def inventory_search(terms: DataFrame, medicine: DataFrame, stock: DataFrame) -> DataFrame:
    """For each untrimmed term: medicines whose name or id matches '%term%' case-insensitively
    (wildcards active, backslash literal), and their summed stock over all batches.

    Terms are probed on the longest literal run between wildcards. Terms made
    only of wildcards match by length: '%'s match anything and each '_' needs
    one character, so they are answered from per-length counts.
    """
    t = terms.select("term", F.lower("term").alias("_l"))
    runs = F.filter(F.split(F.col("_l"), "[%_]"), lambda r: F.length(r) > 0)
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    t = t.withColumn("_lit", longest)
    qty = stock.groupBy("medicine_id").agg(F.sum("quantity").alias("_q")).hint("merge")
    meds = medicine.select(
        "medicine_id", F.lower("medicine_name").alias("_lname"), F.lower("medicine_id").alias("_lid")
    ).join(qty, "medicine_id", "left").hint("merge")

    index = gram_index(medicine)
    # a term of at most three characters without wildcards is itself a gram: answer it from
    # one aggregate row per gram instead of expanding it against every medicine holding it
    plain_short = (F.col("_l") == F.col("_lit")) & (F.length("_lit") <= GRAM)
    per_gram = gram_index(medicine.join(qty, "medicine_id", "left"), "_q").groupBy("gram").agg(
        F.count(F.lit(1)).alias("match_count"), F.sum(F.coalesce("_q", F.lit(0))).alias("total_quantity"))
    by_gram = t.filter(plain_short).join(per_gram, F.col("_lit") == F.col("gram")).select(
        "term", "match_count", "total_quantity")
    lit_terms = t.filter((F.col("_lit") != "") & ~plain_short)
    probes = _probe_gram(lit_terms.select("term", "_lit"), "term", index, F.col("_lit"))
    pattern = F.concat(F.lit("%"), _like_escape(F.col("_l")), F.lit("%"))
    cand = probes.join(index, "gram").join(meds, "medicine_id").join(lit_terms.select("term", "_l"), "term")
    matched = cand.filter(F.like(F.col("_lname"), pattern) | F.like(F.col("_lid"), pattern))
    by_literal = matched.groupBy("term").agg(
        F.count(F.lit(1)).alias("match_count"), F.sum(F.coalesce("_q", F.lit(0))).alias("total_quantity")
    ).unionByName(by_gram)

    wild = t.filter(F.col("_lit") == "").withColumn("_len", F.length(F.regexp_replace("_l", "%", "")))
    longest_text = F.greatest(F.length("_lname"), F.length("_lid"))
    per_len = meds.groupBy(longest_text.alias("_len")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("_q", F.lit(0))).alias("_s")
    )
    top = per_len.agg(F.max("_len").alias("_max"))
    lengths = top.select(F.explode(F.sequence(F.lit(0), F.coalesce("_max", F.lit(0)))).alias("_len"))
    # medicines whose longer text has at least L characters, for every L up to the longest
    suffix = Window.orderBy(F.col("_len").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_least = lengths.join(per_len, "_len", "left").select(
        "_len",
        F.sum(F.coalesce("_n", F.lit(0))).over(suffix).alias("match_count"),
        F.sum(F.coalesce("_s", F.lit(0))).over(suffix).alias("total_quantity"),
    )
    need = wild.join(at_least, "_len").select("term", "match_count", "total_quantity")

    found = by_literal.unionByName(need)
    return t.join(found, "term", "left").select(
        "term",
        F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def medicine_name_clashes(medicine: DataFrame) -> DataFrame:
    """Lower-cased (untrimmed) names shared by two or more medicines; the lowest id wins a match."""
    return (
        medicine.groupBy(F.lower("medicine_name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("medicine_count"), F.sort_array(F.collect_list("medicine_id")).alias("medicine_ids"))
        .filter(F.col("medicine_count") >= 2)
        .select("name_key", "medicine_count", F.col("medicine_ids")[0].alias("winner_id"), "medicine_ids")
    )


def directory(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """A listing numbered by lower-cased name, then id as text."""
    return with_position(df, [F.lower(name_col), id_col])
