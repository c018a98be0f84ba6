"""Find personal data in texts: e-mail and network addresses, payment cards and telephone numbers.

Each kind has a strict form with checks of its own, and most have looser forms, such as
``name [at] host [dot] org``. Four labelers vote on every candidate: its form, lists of
known parts, the words before it and the signs around it. How far each labeler can be
trusted is not given but estimated from all votes by expectation-maximisation, and the
labels that follow train a logistic classifier of candidates. Spans in strict form are
always reported, others when the classifier accepts them.

Candidates are found, judged and counted with DataFrame functions. Only the number of
candidates of each combination of votes and measures, a few hundred rows at most,
reaches the driver, where both models are fitted.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# A match can only start where a run of its signs starts or where the last match ended (\G). Saying so, and never
# giving back what was read (++), changes no match and keeps the search linear in texts of any length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++ ?[\[({] ?at ?[\])}] ?[a-z0-9-]++"
    r"(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-z:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-z:])",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
}

# Known parts of real data: common top-level domains, public network ranges, card issuers' first digits,
# and first digits of countries' calling codes or of area codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|dev|app|eu|uk|de|fr|es|it|nl|pl|ru|cn|jp|kr|in|br|us|ca|au|ch|at)$",
    "ip": r"(?i)^(?!0|10\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.|22[4-9]|2[3-5][0-9]\.)[0-9]|^[23][0-9a-f]{3}:",
    "card": r"^(?:4|5[0-8]|2[2-7]|3[0-9]|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}

# Words that announce a kind, and words that announce some other number.
CUES = {
    "email": "e-?mail|mail|contact|write|send|reach",
    "ip": "ip|host|server|address|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|payment|paid",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|contact|whatsapp|sms",
}
OTHER_NUMBERS = "order|invoice|isbn|issn|version|build|serial|ticket|ref|token|hash|key|section|doi|patent|release"

VOTES = ("form", "known", "words", "signs")
MEASURES = ("strict", "valid", "listed", "announced", "other", "glued", "parted", "dull")

# Characters of text kept before and after a candidate.
BEFORE, AFTER = 40, 1


def _found(text: Column, kind: str, strict: bool) -> Column:
    """The matches of one form, each with the length of the gap before it and the text on both sides; null if none.

    The last element is what follows the last match.
    """
    pattern = (STRICT if strict else LOOSE)[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    return F.when(
        text.rlike(pattern),
        F.transform(
            parts,
            lambda part: F.struct(
                F.lit(kind).alias("kind"),
                F.lit(strict).alias("strict"),
                F.length(part["gap"]).alias("gap"),
                F.substring(part["gap"], -BEFORE, BEFORE).alias("before"),
                F.substring(part["gap"], 1, AFTER).alias("head"),
                part["match"].alias("match"),
            ),
        ),
    )


def _valid(kind: Column, match: Column) -> Column:
    """Whether a strict match passes the checks of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(kind == "ip", match.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}$"))
        .when(kind == "card", F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _by_kind(value: dict[str, Column]) -> Column:
    """The value that belongs to a row's kind."""
    chosen = F.lit(None)
    for kind, one in value.items():
        chosen = F.when(F.col("kind") == kind, one).otherwise(chosen)
    return chosen


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate span with its votes and measures; a document without any has one row with a null kind.

    ``row`` tells the rows of ``documents`` apart. ``start`` and ``end`` count characters
    (code points) from 0, the end exclusive. ``base`` marks strict spans that pass their
    checks. Votes are 1, 0 or -1 for no opinion; measures are 0 or 1.
    """
    text = F.col("text")
    forms = [_found(text, kind, True) for kind in STRICT] + [_found(text, kind, False) for kind in LOOSE]
    found = (
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")
        )
        .select("row", "doc_id", F.flatten(F.filter(F.array(*forms), lambda form: form.isNotNull())).alias("found"))
        .select("row", "doc_id", F.posexplode_outer("found").alias("nth", "found"))
        .select("row", "doc_id", "nth", "found.*")
    )
    in_text = Window.partitionBy("row", "kind", "strict").orderBy("nth")
    length = F.coalesce(F.length("match"), F.lit(0))
    placed = found.select(
        "*",
        (F.sum(F.col("gap") + length).over(in_text) - length).alias("start"),
        F.coalesce(F.lead("head").over(in_text), F.lit("")).alias("after"),
    ).where("kind is null or match is not null")
    kind, match = F.col("kind"), F.col("match")
    cue = _by_kind({one: F.col("before").rlike(rf"(?i)\b(?:{words})\b") for one, words in CUES.items()})
    measured = placed.select(
        "row",
        "doc_id",
        "kind",
        F.col("start").cast("long"),
        (F.col("start") + length).cast("long").alias("end"),
        F.col("strict").cast("int").alias("strict"),
        (F.col("strict") & _valid(kind, match)).cast("int").alias("valid"),
        _by_kind({one: F.regexp_replace(match, r"[\])}]+$", "").rlike(part) for one, part in KNOWN.items()}).cast("int").alias("listed"),
        cue.cast("int").alias("announced"),
        F.col("before").rlike(rf"(?i)\b(?:{OTHER_NUMBERS})\b").cast("int").alias("other"),
        (F.col("before").rlike(r"[\p{L}\p{N}_=/\\-]$") | F.col("after").rlike(r"^[\p{L}\p{N}_=/\\]")).cast("int").alias("glued"),
        match.rlike("[ ().-]").cast("int").alias("parted"),
        match.rlike(r"([0-9])\1{5}").cast("int").alias("dull"),
    )
    return measured.select(
        "*",
        ((F.col("strict") == 1) & (F.col("valid") == 1)).alias("base"),
        F.when(F.col("strict") == 0, -1).otherwise(F.col("valid")).alias("form"),
        F.col("listed").alias("known"),
        F.when(F.col("announced") == 1, 1).when(F.col("other") == 1, 0).otherwise(-1).alias("words"),
        F.when(F.col("glued") + F.col("dull") > 0, 0).otherwise(1).alias("signs"),
    )


def weigh_votes(counts: list[tuple[str, tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[str, tuple[int, ...]], float]:
    """The chance that candidates of a kind with certain votes are real, by expectation-maximisation.

    ``counts`` holds ``(kind, votes, candidates)``. Each labeler has one rate of saying yes
    to real candidates and one to false ones; each kind has its share of real ones. The rates start from,
    and are held near, labelers that are mostly right, as if 20 more candidates had been seen.
    """
    trust = 20.0
    start = (0.95, 0.7, 0.8, 0.7)
    yes = {True: list(start), False: [1 - rate for rate in start]}
    share = {kind: 0.5 for kind, _, _ in counts}
    chance: dict[tuple[str, tuple[int, ...]], float] = {}
    for _ in range(rounds):
        for kind, votes, _ in counts:
            odds = log(share[kind] / (1 - share[kind]))
            for vote, real, false in zip(votes, yes[True], yes[False]):
                if vote >= 0:
                    odds += log(real / false) if vote else log((1 - real) / (1 - false))
            chance[kind, votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        for kind in share:
            of_kind = [(chance[one, votes] * n, n) for one, votes, n in counts if one == kind]
            share[kind] = (sum(real for real, _ in of_kind) + 1) / (sum(n for _, n in of_kind) + 2)
        for truth, rates in yes.items():
            for nth, first in enumerate(start if truth else [1 - rate for rate in start]):
                said = total = 0.0
                for kind, votes, n in counts:
                    if votes[nth] >= 0:
                        weight = n * (chance[kind, votes] if truth else 1 - chance[kind, votes])
                        said, total = said + weight * votes[nth], total + weight
                rates[nth] = (said + trust * first) / (total + trust)
    return chance


def train_classifier(counts: list[tuple[tuple[int, ...], float, int]], steps: int = 400) -> list[float]:
    """Weights, the constant last, of a logistic regression on ``(measures, chance of being real, candidates)``."""
    width = len(counts[0][0]) + 1
    total = sum(n for _, _, n in counts)
    rows = [((*measures, 1), chance, n / total) for measures, chance, n in counts]
    weights, slope_mean, slope_square = [0.0] * width, [0.0] * width, [0.0] * width
    for step in range(1, steps + 1):
        slope = [0.001 * weight for weight in weights]
        for measures, chance, share in rows:
            score = sum(weight for weight, measure in zip(weights, measures) if measure)
            miss = share * (1 / (1 + exp(-max(-30.0, min(30.0, score)))) - chance)
            for nth, measure in enumerate(measures):
                if measure:
                    slope[nth] += miss
        for nth, one in enumerate(slope):
            slope_mean[nth] += 0.1 * (one - slope_mean[nth])
            slope_square[nth] += 0.01 * (one * one - slope_square[nth])
            mean, square = slope_mean[nth] / (1 - 0.9**step), slope_square[nth] / (1 - 0.99**step)
            weights[nth] -= 0.1 * mean / (square**0.5 + 1e-8)
    return weights


def learn(found: DataFrame) -> dict[str, list[float]]:
    """A classifier for each kind that has candidates, from the votes on all of them."""
    seen = found.where("kind is not null").groupBy("kind", *VOTES, *(f"`{name}`" for name in MEASURES)).count().collect()
    votes: dict[tuple[str, tuple[int, ...]], int] = {}
    for row in seen:
        pattern = (row["kind"], tuple(row[name] for name in VOTES))
        votes[pattern] = votes.get(pattern, 0) + row["count"]
    chance = weigh_votes([(*pattern, n) for pattern, n in sorted(votes.items())])
    measured: dict[str, list] = {}
    for row in sorted(seen):
        real = chance[row["kind"], tuple(row[name] for name in VOTES)]
        measured.setdefault(row["kind"], []).append((tuple(row[name] for name in MEASURES), real, row["count"]))
    return {kind: train_classifier(counts) for kind, counts in measured.items()}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, end, base, score)`` for every span of personal data.

    ``score`` is the classifier's, from 0 to 1. Strict spans (``base``) are all reported, also where spans of two
    kinds overlap; others from a score of 0.5 on, where they overlap no candidate that is reported and began
    earlier, and no strict span. A document without personal data has one row with a null kind, as have
    null and empty texts. Rows with equal ids are documents of their own. Other columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    found = candidates(documents).checkpoint()
    scores = {
        kind: 1 / (1 + F.exp(-sum((weight * F.col(name) for weight, name in zip(weights, MEASURES)), F.lit(weights[-1]))))
        for kind, weights in learn(found).items()
    }
    scored = found.withColumn("score", _by_kind(scores).cast("double")).withColumn(
        "taken", F.coalesce(F.col("base") | (F.col("score") >= 0.5), F.lit(False))
    )
    in_text = Window.partitionBy("row").orderBy("start", F.desc("base"), "end", "kind", "strict")
    reached = F.max(F.when(F.col("taken"), F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    kept = F.col("taken") & (F.col("base") | free)
    spans = scored.select("row", "doc_id", "base", "score", kept.alias("kept"), *(F.when(kept, F.col(name)).alias(name) for name in ("kind", "start", "end")))
    # one row without a span stays for each document, so that none is lost
    first = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("kept"), "start", "end", "kind"))
    return (
        spans.withColumn("nth", first)
        .where("kept or nth = 1")
        .select(
            "row", "doc_id", "kind", "start", "end",
            F.when(F.col("kept"), F.col("base")).alias("base"), F.when(F.col("kept"), F.col("score")).alias("score"),
        )
    )


def personal_data_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: strict spans by kind, a digest of them, and the list of all spans."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind", "base"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    found = (
        find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
        .groupBy("row", "doc_id")
        .agg(
            *(F.count(F.when(F.col("base") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
    )
    return found.select(
        "doc_id",
        *(f"n_{kind}" for kind in KINDS),
        F.sha2(written(F.filter("spans", lambda one: one["base"])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
