"""Accounts that probably belong to one person, judged by names, phone and place of living.

Two accounts are compared only if they share a phone number, a postal address or a
name. What an agreement is worth is learned from the table itself: how often any two
accounts agree by chance follows from how common each value is, and how often those of one
person do is fitted together with the number of such pairs (expectation
maximisation over the patterns of agreement). No examples are needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import strip_ws

FIELDS = ("first_name", "last_name", "phone_number", "address", "postal_code", "city", "country")
#: Levels of agreement of each comparison, highest last; 0 is a contradiction and -1 says nothing.
LEVELS = {"name": 2, "phone": 1, "place": 2, "country": 1}
ROUNDS = 50
#: Pairs of one person that the first guess counts for, so that a few chance namesakes don't change it.
GUESSED = 20
#: Share of a person's accounts that may contradict each other in one comparison.
CONTRADICTIONS = 0.2


def _folded(accounts: DataFrame) -> DataFrame:
    """The compared columns in lower case, without white space at the ends; empty ones are null."""
    texts = {c: F.lower(strip_ws(c)) for c in FIELDS}
    texts["phone_number"] = F.regexp_replace("phone_number", "[^0-9]", "")
    texts["postal_code"] = F.regexp_replace(texts["postal_code"], " ", "")
    return accounts.select("user_id", *[F.when(t != "", t).alias(c) for c, t in texts.items()])


def _all_of(*parts: Column) -> Column:
    """The parts as one key, null if one of them is."""
    return F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]), F.to_json(F.array(*parts)))


def _keys() -> dict[str, Column]:
    """What two accounts may share to be compared."""
    first, last = F.col("first_name"), F.col("last_name")
    return {"phone": F.col("phone_number"), "place": _all_of(F.col("address"), F.col("postal_code")),
            # Either order of the names gives the same key.
            "name": F.when(first.isNotNull() & last.isNotNull(),
                           _all_of(F.least(first, last), F.greatest(first, last))),
            # Finds names with a slip at the start.
            "like": _all_of(first, F.right(last, F.lit(3)), F.col("country"))}


def candidate_pairs(people: DataFrame, crowd: int) -> DataFrame:
    """Distinct pairs ``a``, ``b`` that share a key.

    A key that more than ``crowd`` accounts share counts only together with the first
    name; what is shared by a crowd even then (a test identity, say) is no sign of
    one person.
    """
    keyed = people.select("user_id", "first_name", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in _keys().items()])).alias("_k")
    ).select("user_id", "first_name", "_k.*").where(F.col("key").isNotNull())

    def sized(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("kind", "key").agg(F.count("*").alias("_n")).where("_n > 1"), ["kind", "key"])

    first = sized(keyed)
    narrow = sized(first.where(F.col("_n") > crowd).drop("_n")
                   .withColumn("key", F.concat_ws("\n", "key", "first_name")))
    members = first.unionByName(narrow).where(F.col("_n") <= crowd).select("kind", "key", "user_id")
    a, b = members.withColumnRenamed("user_id", "a"), members.withColumnRenamed("user_id", "b")
    return a.join(b, ["kind", "key"]).where("a < b").select("a", "b").distinct()


def compared(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair with its level of agreement in every comparison."""
    a = people.select(F.struct(*FIELDS).alias("x"), F.col("user_id").alias("a"))
    b = people.select(F.struct(*FIELDS).alias("y"), F.col("user_id").alias("b"))

    def same(c: str, d: str | None = None) -> Column:
        return F.coalesce(F.col(f"x.{c}") == F.col(f"y.{d or c}"), F.lit(False))

    def known(*columns: str) -> Column:
        return reduce(lambda p, q: p | q, [F.col(f"x.{c}").isNotNull() & F.col(f"y.{c}").isNotNull() for c in columns])

    slip = same("first_name") & (F.coalesce(F.levenshtein("x.last_name", "y.last_name"), F.lit(9)) <= 1)
    swapped = same("first_name", "last_name") & same("last_name", "first_name")
    levels = {
        "name": F.when(slip | swapped, 2).when(same("first_name") | same("last_name"), 1)
        .when(known("first_name", "last_name"), 0),
        "phone": F.when(same("phone_number"), 1).when(known("phone_number"), 0),
        "place": F.when(same("address") & same("postal_code"), 2).when(same("city"), 1).when(known("address", "city"), 0),
        "country": F.when(same("country"), 1).when(known("country"), 0)}
    return pairs.join(a, "a").join(b, "b").select(
        "a", "b", *[F.coalesce(level, F.lit(-1)).alias(c) for c, level in levels.items()])


def chance_agreements(people: DataFrame) -> dict[tuple[str, int], float]:
    """Pairs of accounts that agree at each level, counted from how common the values are."""
    def pairs(*columns: str) -> float:
        sizes = people.dropna(subset=list(columns)).groupBy(*columns).agg(F.count("*").cast("double").alias("n"))
        return sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0

    return {("name", 2): pairs("first_name", "last_name"), ("name", 1): pairs("first_name") + pairs("last_name"),
            ("phone", 1): pairs("phone_number"), ("place", 2): pairs("address", "postal_code"),
            ("place", 1): pairs("city"), ("country", 1): pairs("country")}


def fit_probabilities(patterns: dict[tuple[int, ...], int], agreements: dict[tuple[str, int], float],
                      accounts: int) -> dict[tuple[int, ...], float]:
    """Chance that a pair with each pattern of levels is one person.

    Pairs that share no key are no matches, so only those in ``patterns`` are
    weighed, against all pairs of accounts.
    """
    total = max(1.0, accounts * (accounts - 1) / 2)
    names = list(LEVELS)
    guess = {(c, level): 0.9 / top if level else 0.1 for c, top in LEVELS.items() for level in range(top + 1)}
    matching = dict(guess)
    chance, prior = {}, 1 / max(accounts, 2)
    weight = {p: 0.0 for p in patterns}
    for _ in range(ROUNDS):
        for c, top in LEVELS.items():
            for level in range(top, 0, -1):
                ours = sum(n * weight[p] for p, n in patterns.items() if p[names.index(c)] == level)
                chance[c, level] = min(0.9 / top, max(agreements[c, level] - ours, 1.0) / total)
            chance[c, 0] = 1 - sum(chance[c, level] for level in range(1, top + 1))
        for p in patterns:
            odds = prior / (1 - prior)
            for c, level in zip(names, p):
                if level >= 0:
                    odds *= matching[c, level] / chance[c, level]
            weight[p] = odds / (1 + odds)
        prior = min(0.5, max(sum(n * weight[p] for p, n in patterns.items()), 0.5) / total)
        for i, (c, top) in enumerate(LEVELS.items()):
            known = sum(n * weight[p] for p, n in patterns.items() if p[i] >= 0)
            for level in range(top + 1):
                ours = sum(n * weight[p] for p, n in patterns.items() if p[i] == level)
                matching[c, level] = (ours + GUESSED * guess[c, level]) / (known + GUESSED)
            matching[c, 0] = min(matching[c, 0], CONTRADICTIONS)
    return weight


def probable_same_person(accounts: DataFrame, least: float = 0.5, crowd: int = 100) -> DataFrame:
    """Pairs of accounts that are one person with a probability of at least ``least``.

    Emails, ids and all other columns are ignored. Two nulls are no agreement.
    """
    people = _folded(accounts).checkpoint(eager=True)
    levels = list(LEVELS)
    pairs = compared(people, candidate_pairs(people, crowd)).checkpoint(eager=True)
    # At most one row per combination of levels: 144.
    patterns = {tuple(r[c] for c in levels): r["count"] for r in pairs.groupBy(*levels).count().collect()}
    fitted = fit_probabilities(patterns, chance_agreements(people), people.count())
    scores = accounts.sparkSession.createDataFrame(
        [(*p, w) for p, w in fitted.items() if w >= least],
        ", ".join(f"{c} int" for c in levels) + ", match_probability double")
    return pairs.join(F.broadcast(scores), levels).select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), "match_probability")
