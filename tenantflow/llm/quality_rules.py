"""Rule bitmask ledger: every quality rule is evaluated once per document.

``rule_ledger`` stores the measurements and one failure bit per rule. Policies are
versioned sets of rules applied to the stored bits, so trying another policy, or asking
what a single rule costs, never reads the texts again.

Null texts count as empty. Texts without words have zero measurements and fail ``few_words``.
Repeated rows are judged each on its own, and an empty table gives an empty ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import unwrapped, wrapped

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: Rule name -> condition over the measurements; the position is the rule's bit.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_upper > word_chars",
}

#: Policy version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": tuple(RULES),
}


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules`` (a bitmask over ``RULES``) to every row.

    Measurements (long): ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines``, ``n_upper`` and ``n_repeat_words`` (words inside a window of five
    words that occurs twice or more in the text). They replace columns of the same names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = (wrapped(docs, text_col).withColumn("_text", text)
             .withColumn("_words", F.filter(F.split("_text", WORD_BREAK), lambda w: w != ""))
             .withColumn("_lines", lines)
             .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    at = lambda i, k: F.get("_hashes", i + k)
    windows = split.withColumn("_windows", F.when(
        F.size("_hashes") >= 5,
        F.transform(F.sequence(F.lit(0), F.size("_hashes") - 5), lambda i: F.xxhash64(*[at(i, k) for k in range(5)])),
    ).otherwise(F.array().cast("array<bigint>")))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.aggregate("_words", F.lit(0), lambda n, w: n + F.length(w)),
        "n_symbols": F.length(F.regexp_replace("_text", SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_upper": F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")),
        "n_repeat_words": F.when(F.size("_windows") == F.size(F.array_distinct("_windows")), 0)
                           .otherwise(_covered_by_repeats(F.col("_windows"))),
    }
    out = windows.withColumns({k: v.cast("long") for k, v in measures.items()})
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    out = out.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))
    return unwrapped(out, docs.columns, (text_col,), (*measures, "failed_rules"))


def _covered_by_repeats(windows: Column) -> Column:
    """Words covered by the five-word windows whose hash occurs more than once."""
    keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds the sorted windows to a name, so they are sorted once.
    repeated = F.transform(F.array(keyed), lambda s: F.filter(
        s, lambda w, i: (F.get(s, i - 1)["h"] == w["h"]) | (F.get(s, i + 1)["h"] == w["h"])))
    starts = F.sort_array(F.transform(F.get(repeated, F.lit(0)), lambda w: w["i"]))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, zero, lambda a, i: F.struct(
        (a["n"] + 5 - F.greatest(F.lit(0), a["end"] - i)).alias("n"), (i + 5).alias("end")), lambda a: a["n"])


def policy_mask(version: str) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[version])


def apply_policy(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablation(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The rows are first counted per distinct bitmask, of which there are few at any size.
    """
    mask = policy_mask(version)
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, n in enumerate(RULES) if mask >> i & 1])
    return (masks.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))
