"""Rule learning: embed pending patterns, cluster them, propose and validate one
masking rule per cluster, merge accepted rules into the profiles, and mark the
patterns processed.

Model calls are pluggable batch functions run in Arrow batches; the defaults
are offline and deterministic:

* the embedder hashes word tokens into signed buckets (feature hashing,
  Weinberger et al., 2009): tokens are split in the JVM and counted per Arrow
  batch with numpy;
* the proposer keeps the token positions on which a cluster's members agree
  and turns the rest into ``\\S+`` gaps, in the manner of the Drain log parser
  (He et al., 2017).

Replies of a proposer, recorded (``rule_replies``) or asked for in batches
(:func:`proposed_rules`), are parsed and validated exactly like the default
proposer's output.
"""

from __future__ import annotations

from collections.abc import Callable

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from faultline.functions.regex import compiles, flagged_pattern, has_empty_match, matches_empty, \
    replacement_ok
from faultline.functions.rules import WS
from faultline.functions.strict_json import json_object
from faultline.operators.profiles import RULE_TYPE
from faultline.storage import materialize

EMBED_CHARS = 8000
SAMPLE_CHARS = 200
SAMPLES_PER_CLUSTER = 10
MAX_ATTEMPTS = 2


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


# -- replies ----------------------------------------------------------------------

def unfence(reply: Column) -> Column:
    """Trim; drop one leading ```json (else ```) and one trailing ```; trim again."""
    t = _strip(reply)
    t = (F.when(t.startswith("```json"), F.substring(t, 8, 1 << 30))
         .when(t.startswith("```"), F.substring(t, 4, 1 << 30)).otherwise(t))
    t = F.when(t.endswith("```"), F.substring(t, F.lit(1), F.length(t) - 3)).otherwise(t)
    return _strip(t)


def parse_rule_replies(replies: DataFrame) -> DataFrame:
    """Candidate rule fields from each raw reply, or ``parsed`` false."""
    replies = replies.withColumn("__object", json_object(unfence(F.col("reply"))))
    body, is_obj = F.try_parse_json("__object"), F.col("__object").isNotNull()

    def field(path, typ):
        return F.when(is_obj, F.try_variant_get(body, path, typ))

    return replies.select(
        "stream_id", "cluster_id", "attempt", "replied_at", is_obj.alias("parsed"),
        F.coalesce(field("$.name", "string"), field("$.rule_name", "string")).alias("name"),
        field("$.pattern", "string").alias("pattern"),
        field("$.replacement", "string").alias("replacement"),
        field("$.flags", "int").alias("flags"))


# -- validation -----------------------------------------------------------------------

def validate_rules(candidates: DataFrame, samples: DataFrame) -> DataFrame:
    """Accept or reject each candidate against its cluster's member texts.

    ``candidates`` come from :func:`parse_rule_replies` (or a proposer) and
    ``samples`` hold stream_id, cluster_id and message.  A pattern is only
    evaluated after it is known to compile, so a bad rule never fails the job.
    """
    rx = flagged_pattern(F.col("pattern"), F.col("flags"))
    missing = (F.col("name").isNull() | F.col("pattern").isNull()
               | F.col("replacement").isNull() | F.col("flags").isNull())
    pre = (F.when(~F.col("parsed"), F.lit("unparsed"))
           .when(missing, F.lit("missing_key"))
           .when(~compiles(rx), F.lit("bad_pattern"))
           .when(~replacement_ok(rx, F.col("replacement")), F.lit("bad_group_ref")))
    c = candidates.withColumn("__pre", pre).withColumn("__rx", F.when(F.col("__pre").isNull(), rx))
    safe = F.col("__rx")
    per_sample = (c.filter(F.col("__rx").isNotNull())
                  .select("stream_id", "cluster_id", "attempt", "__rx")
                  .dropDuplicates()
                  .join(samples.select("stream_id", "cluster_id", "message"),
                        ["stream_id", "cluster_id"])
                  .groupBy("stream_id", "cluster_id", "attempt", "__rx")
                  .agg(F.bool_or(F.regexp_like(F.col("message"), safe)).alias("__any"),
                       F.bool_or(has_empty_match(F.col("message"), safe)).alias("__empty")))
    j = c.join(per_sample, ["stream_id", "cluster_id", "attempt", "__rx"], "left")
    reason = (F.when(F.col("__pre").isNotNull(), F.col("__pre"))
              .when(matches_empty(safe) | F.coalesce("__empty", F.lit(False)),
                    F.lit("matches_empty"))
              .when(~F.coalesce("__any", F.lit(False)), F.lit("no_sample_match")))
    return j.select("stream_id", "cluster_id", "attempt", "name", "pattern", "replacement",
                    "flags", reason.isNull().alias("accepted"), reason.alias("reason"),
                    *[c_ for c_ in ("replied_at",) if c_ in candidates.columns])


def accepted_rules(validated: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rules: the lowest accepted attempt per cluster, then the first of a
    name per group by (replied_at, cluster_id).  ``by`` names columns, such as a day,
    whose values are chosen from apart."""
    acc = validated.filter(F.col("accepted")).dropDuplicates([*by, "stream_id", "cluster_id", "attempt"])
    w1 = Window.partitionBy(*by, "stream_id", "cluster_id").orderBy("attempt")
    acc = acc.withColumn("__a", F.row_number().over(w1)).filter(F.col("__a") == 1)
    w2 = Window.partitionBy(*by, "stream_id", "name").orderBy("replied_at", "cluster_id")
    return acc.withColumn("__n", F.row_number().over(w2)).filter(F.col("__n") == 1) \
        .drop("__a", "__n")


def profile_history(profiles: DataFrame, daily_rules: DataFrame) -> DataFrame:
    """Each group's profile after every day that added rules to it, as daily merges would leave it.

    ``daily_rules`` are accepted rules with the ``run_day`` of their merge.  A name
    enters a profile on its first day, and ordinals follow the order of replies,
    so all days merge at once and each keeps the rules that had come by then.
    """
    w = Window.partitionBy("stream_id", "name").orderBy("run_day", "replied_at", "cluster_id")
    first = daily_rules.withColumn("__n", F.row_number().over(w)).filter("__n = 1").drop("__n")
    merged = merge_stream_rules(profiles, first).filter("rules_added > 0")
    known = profiles.select("stream_id", F.explode("custom_rules").alias("rule")).select("stream_id", F.col("rule.name").alias("name"))
    came = (first.join(known, ["stream_id", "name"], "left_anti").groupBy("stream_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "run_day"))).alias("came"))
            .withColumn("days", F.array_sort(F.array_distinct(F.map_values("came")))))
    days = merged.join(came, "stream_id").select("*", F.posexplode("days").alias("place", "run_day"))
    return days.select(
        "run_day", "stream_id",
        F.filter("custom_rules", lambda r: F.coalesce(F.try_element_at("came", r["name"]) <= F.col("run_day"), F.lit(True)))
        .alias("custom_rules"), "base_rules_enabled", (F.col("rule_version") + F.col("place")).alias("rule_version"))


def merge_stream_rules(profiles: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Append rules with names a group's profile lacks; one version step per merge that adds.

    ``new_rules`` holds stream_id, name, pattern, replacement, flags, replied_at
    and cluster_id.  Ordinals continue after the profile's highest.  A group
    without a profile gets one at version 1 with the base rules on.
    """
    existing = profiles.select("stream_id", F.explode("custom_rules").alias("r")) \
        .select("stream_id", F.col("r.name").alias("name"))
    fresh = new_rules.join(existing, ["stream_id", "name"], "left_anti")
    top = profiles.select("stream_id", F.coalesce(
        F.array_max(F.transform("custom_rules", lambda r: r["ordinal"])), F.lit(-1))
        .alias("__max"))
    w = Window.partitionBy("stream_id").orderBy("replied_at", "cluster_id")
    numbered = (fresh.join(top, "stream_id", "left")
                .withColumn("ordinal", (F.coalesce("__max", F.lit(-1))
                                        + F.row_number().over(w)).cast("int")))
    added = numbered.groupBy("stream_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "ordinal", "name", "pattern", "replacement", F.col("flags").cast("int").alias("flags"))))
        .alias("__new"),
        F.count(F.lit(1)).alias("__added"))
    p = profiles.withColumn("__known", F.lit(True))
    j = p.join(added, "stream_id", "full_outer")
    known = F.coalesce("__known", F.lit(False))
    grew = F.coalesce("__added", F.lit(0)) > 0
    rules = F.when(grew, F.concat(F.coalesce("custom_rules", F.array().cast(f"array<{RULE_TYPE}>")),
                                  F.col("__new"))).otherwise(F.col("custom_rules"))
    version = F.when(~known, F.lit(1)).when(grew, F.col("rule_version") + 1) \
        .otherwise(F.col("rule_version"))
    return j.select("stream_id", rules.cast(f"array<{RULE_TYPE}>").alias("custom_rules"),
                    F.when(known, F.col("base_rules_enabled")).otherwise(F.lit(True))
                    .alias("base_rules_enabled"),
                    version.cast("bigint").alias("rule_version"),
                    F.coalesce("__added", F.lit(0)).cast("int").alias("rules_added"))


# -- embedding ------------------------------------------------------------------------

def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of the first 8,000 characters, without digits.

    Tokens holding a digit are left out: in log lines they are nearly always
    the variable part (ids, counts, times), and keeping them would push lines
    of one family apart.
    """
    toks = F.split(F.lower(F.substring(text, 1, EMBED_CHARS)), r"[^\p{L}\p{N}_]+")
    return F.filter(toks, lambda t: (F.length(t) > 0) & ~t.rlike(r"\p{N}"))


def _bucket_vectors(dim: int):
    @pandas_udf(ArrayType(FloatType()))
    def vectors(token_lists: pd.Series) -> pd.Series:
        out = []
        for toks in token_lists:
            v = np.zeros(dim)
            if toks is not None and len(toks):
                h = np.fromiter((zlib.crc32(t.encode("utf-8")) for t in toks), dtype=np.int64,
                                count=len(toks))
                np.add.at(v, h % dim, np.where((h // dim) % 2 == 0, 1.0, -1.0))
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32))
        return pd.Series(out)

    return vectors


def hashed_embedding(text: Column, dim: int = 64) -> Column:
    """Feature-hashed bag of word tokens, signed, scaled to unit length.

    Tokenising stays in the JVM; the bucket counts run per Arrow batch in
    numpy, linear in the number of tokens.
    """
    return _bucket_vectors(dim)(word_tokens(text))


EmbedFn = Callable[[pd.Series], pd.Series]

EMBED_RESULT = StructType([StructField("embedding", ArrayType(FloatType())),
                           StructField("error", StringType())])


def model_embedder(fn: EmbedFn):
    """Wrap a user batch function (texts to vectors) as an Arrow-batched column function.

    A batch that raises is retried row by row, so one bad text fails only its
    own row, which keeps its ``error`` and stays pending.
    """
    @pandas_udf(EMBED_RESULT)
    def embed(texts: pd.Series) -> pd.DataFrame:
        try:
            vecs = list(fn(texts))
            errs = [None] * len(vecs)
        except Exception:
            vecs, errs = [], []
            for t in texts:
                try:
                    vecs.append(list(fn(pd.Series([t])))[0])
                    errs.append(None)
                except Exception as e:
                    vecs.append(None)
                    errs.append(type(e).__name__)
        return pd.DataFrame({"embedding": vecs, "error": errs})

    return embed


def embed_pending(pending: DataFrame, embedder: EmbedFn | None = None, dim: int = 64) -> DataFrame:
    """Embed the raw text (at most 8,000 characters) of each pending row.

    Adds ``embedding`` and ``error``; rows that fail keep a null vector.
    """
    text = F.substring(F.col("message"), 1, EMBED_CHARS)
    if embedder is None:
        return pending.withColumn("embedding", hashed_embedding(text, dim)) \
            .withColumn("error", F.lit(None).cast("string"))
    out = pending.withColumn("__e", model_embedder(embedder)(text))
    return out.withColumn("embedding", F.col("__e.embedding")) \
        .withColumn("error", F.col("__e.error")).drop("__e")


# -- proposing ----------------------------------------------------------------------------

def _regex_quote(c: Column) -> Column:
    return F.regexp_replace(c, r"([\\.^$|?*+()\[\]{}])", r"\\$1")


def _replacement_quote(c: Column) -> Column:
    return F.regexp_replace(c, r"([\\$])", r"\\$1")


def template_proposals(members: DataFrame) -> DataFrame:
    """One rule per cluster whose members share a token count: agreeing tokens stay
    literal, differing ones become ``\\S+`` in the pattern and ``<VAR>`` in the
    replacement.  ``members`` holds stream_id, cluster_id and message."""
    toks = members.select("stream_id", "cluster_id", F.split(_strip(F.col("message")), f"{WS}+")
                          .alias("toks"))
    shape = toks.groupBy("stream_id", "cluster_id").agg(
        F.count_distinct(F.size("toks")).alias("__shapes"), F.count(F.lit(1)).alias("__n"))
    one = shape.filter((F.col("__shapes") == 1) & (F.col("__n") >= 2)).select("stream_id", "cluster_id")
    pos = (toks.join(one, ["stream_id", "cluster_id"], "left_semi")
           .select("stream_id", "cluster_id", F.posexplode("toks").alias("pos", "tok"))
           .groupBy("stream_id", "cluster_id", "pos")
           .agg(F.count_distinct("tok").alias("__v"), F.min("tok").alias("tok")))
    piece = pos.select("stream_id", "cluster_id", "pos",
                       F.when(F.col("__v") == 1, _regex_quote(F.col("tok")))
                       .otherwise(F.lit(r"\S+")).alias("p"),
                       F.when(F.col("__v") == 1, _replacement_quote(F.col("tok")))
                       .otherwise(F.lit("<VAR>")).alias("r"),
                       (F.col("__v") > 1).alias("var"))
    rules = piece.groupBy("stream_id", "cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "p", "r"))).alias("parts"),
        F.bool_or("var").alias("has_var"))
    return rules.filter("has_var").select(
        "stream_id", "cluster_id", F.lit(1).alias("attempt"),
        F.concat(F.lit("LEARNED_"), F.upper(F.substring(F.sha2(
            F.concat_ws("|", "stream_id", "cluster_id"), 256), 1, 8))).alias("name"),
        F.array_join(F.transform("parts", lambda e: e["p"]), r"\s+").alias("pattern"),
        F.array_join(F.transform("parts", lambda e: e["r"]), " ").alias("replacement"),
        F.lit(0).alias("flags"), F.lit(True).alias("parsed"))


ProposeFn = Callable[[list[list[str]]], list[str]]


def ask_proposer(samples: DataFrame, proposer: ProposeFn, attempt: int) -> DataFrame:
    """One reply for each cluster from a user function that takes the sample texts of many clusters.

    A batch that raises is asked again cluster by cluster, and a cluster that fails
    alone has a null reply.
    """
    @pandas_udf(StringType())
    def ask(texts: pd.Series) -> pd.Series:
        batch = [list(t) for t in texts]
        try:
            return pd.Series(list(proposer(batch)), dtype=object)
        except Exception:
            replies = []
            for one in batch:
                try:
                    replies.append(list(proposer([one]))[0])
                except Exception:
                    replies.append(None)
            return pd.Series(replies, dtype=object)

    shown = samples.groupBy("stream_id", "cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("pattern_id", "message")))["message"].alias("texts"))
    return shown.select("stream_id", "cluster_id", F.lit(attempt).alias("attempt"), ask("texts").alias("reply"),
                        F.current_timestamp().alias("replied_at"))


def proposed_rules(members: DataFrame, proposer: ProposeFn) -> DataFrame:
    """Valid rules from a proposer: clusters without one after the first replies are asked once more.

    Replies are written before they are judged, so no cluster is asked twice for one attempt.
    """
    samples, accepted = proposal_samples(members), []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        replies = materialize(ask_proposer(samples, proposer, attempt), "proposer_replies")
        accepted.append(materialize(validate_rules(parse_rule_replies(replies), members).filter("accepted"), "proposed_rules"))
        samples = samples.join(accepted[-1].select("stream_id", "cluster_id"), ["stream_id", "cluster_id"], "left_anti")
    return reduce(DataFrame.unionByName, accepted)


def vector_length(embedder: EmbedFn) -> int:
    """How many values the embedder's vectors have."""
    return len(list(embedder(pd.Series(["ERROR"])))[0])


def cluster_members(queue: DataFrame) -> DataFrame:
    return queue.filter(F.col("cluster_id").isNotNull()).select("stream_id", "cluster_id",
                                                                 "pattern_id", "message")


def proposal_samples(members: DataFrame) -> DataFrame:
    """The ten members with the least pattern ids per cluster, cut to 200 characters."""
    w = Window.partitionBy("stream_id", "cluster_id").orderBy("pattern_id")
    return (members.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") <= SAMPLES_PER_CLUSTER)
            .select("stream_id", "cluster_id", "pattern_id",
                    F.substring("message", 1, SAMPLE_CHARS).alias("message")))


ENRICHMENT = StructType([StructField("summary", StringType()), StructField("severity", StringType()),
                         StructField("category", StringType())])


def model_enricher(fn):
    """Wrap a user hook (pattern, sample) -> dict as an Arrow-batched column function.

    A failing call yields null enrichment for its row, so an alert is never blocked.
    """
    @pandas_udf(ENRICHMENT)
    def enrich(patterns: pd.Series, samples: pd.Series) -> pd.DataFrame:
        rows = []
        for p, s in zip(patterns, samples):
            try:
                d = fn(p, s) or {}
                rows.append((d.get("summary"), d.get("severity"), d.get("category")))
            except Exception:
                rows.append((None, None, None))
        return pd.DataFrame(rows, columns=["summary", "severity", "category"])

    return enrich
