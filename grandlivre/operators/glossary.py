"""Label translation with an ordered rule table.

A rule table has one row per rule: ``(stage, target_column, seq, pattern,
replacement, is_regex, rule_group)``. For one stage and one column, rules run in
increasing ``seq``:

* a rule with a null ``rule_group`` is a *chain* rule: it rewrites the output
  of the step before it;
* rules sharing a ``rule_group`` form one *dictionary* step placed at the
  group's smallest ``seq``. Within it, each distinct pattern keeps the position
  of its first row and the replacement of its last one, and fires only if it
  matched the value as it was when the dictionary step began.

Matching is case-sensitive, on substrings, and every non-overlapping match is
replaced. A literal pattern is plain text; a regular expression uses Java
syntax with ``$n`` naming group ``n`` in the replacement.

The rule table is configuration: it is read once on the driver with a row
bound and validated. Long runs of plain-text rules, and of chain rules with the simplest
regular expressions, go over whole Arrow batches of texts at once
(:func:`replace_in_batches`). Other regular expressions and short runs are native
column expressions: chain rules become nested ``replace`` / ``regexp_replace``
calls inside whole-stage codegen; a dictionary step reads a snapshot column, and a
rule that did not match the snapshot replaces its pattern with itself, so no
expression is duplicated and the plan grows linearly with the rule count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grandlivre.schema import LABELS

STAGES = ("translate", "fixup", "post_upper", "post_filter")
TARGETS = tuple(LABELS)

#: Regular expressions of one-character parts and groups of them, which mean the same in Java and Python but for the dot.
_PART = r"[A-Za-z0-9 ]|\\[!-/:-@\[-`{-~]|\.|\[[A-Za-z0-9]+(?:-[A-Za-z0-9])?\]"
SIMPLE_REGEX = re.compile(rf"(?:{_PART}|\((?:{_PART})+\))+")
#: Every character that Java's dot matches. The last one listed stands between the texts of a batch.
JAVA_DOT = "[^\n\r\u0085\u2028\u2029\udcff]"

#: Rules from which a run of them is worth handing batches of texts to Python.
BATCH_RULES = 16

RULE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("replacement", T.StringType()),
        T.StructField("is_regex", T.BooleanType()),
        T.StructField("rule_group", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    stage: str | None
    target_column: str | None
    seq: int | None
    pattern: str | None
    replacement: str | None
    is_regex: bool
    rule_group: str | None = None

    @property
    def key(self) -> tuple:
        return (self.stage, self.target_column, self.seq)


@dataclass(frozen=True)
class Step:
    """One chain rule, or one dictionary group with its distinct patterns in order.

    ``rules`` holds the effective rules; ``sources`` the ``seq`` of the table row
    each effective rule is counted under (a dictionary pattern's first row).
    """

    seq: int
    dictionary: bool
    rules: tuple[Rule, ...]
    sources: tuple[int, ...]


class RuleTableError(ValueError):
    """The rule table has faulty rules; the message lists them."""


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table, which people maintain by hand, to the driver."""
    cols = [f.name for f in RULE_SCHEMA.fields]
    rows = rules.select(*[F.col(c) if c in rules.columns else F.lit(None).alias(c) for c in cols]).collect()
    return [
        Rule(r["stage"], r["target_column"], None if r["seq"] is None else int(r["seq"]), r["pattern"], r["replacement"], bool(r["is_regex"]), r["rule_group"])
        for r in rows
    ]


def _regex_compiles(spark: SparkSession | None, pattern: str) -> bool:
    """Whether Java's regex engine accepts ``pattern`` (the engine Spark matches with)."""
    if spark is not None:
        jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
        if jvm is not None:
            try:
                jvm.java.util.regex.Pattern.compile(pattern)
                return True
            except Exception:
                return False
    try:
        re.compile(pattern)
        return True
    except re.error:
        return False


def check_rules(rules: Sequence[Rule], spark: SparkSession | None = None) -> list[tuple[str, str, int, str]]:
    """Every faulty rule with its reason, as ``(stage, target_column, seq, reason)``, sorted and distinct."""
    faults: set[tuple] = set()
    counts: dict[tuple, int] = {}
    for r in rules:
        counts[r.key] = counts.get(r.key, 0) + 1
    for r in rules:
        key = r.key
        if r.stage not in STAGES:
            faults.add(key + ("unknown_stage",))
        if r.target_column not in TARGETS:
            faults.add(key + ("unknown_column",))
        if r.pattern is None or r.pattern == "":
            faults.add(key + ("empty_pattern",))
        if r.replacement is None:
            faults.add(key + ("null_replacement",))
        if r.is_regex and r.pattern and not _regex_compiles(spark, r.pattern):
            faults.add(key + ("bad_regex",))
        if counts[key] > 1:
            faults.add(key + ("duplicate_seq",))
    return sorted(faults, key=lambda t: tuple("" if v is None else str(v) for v in t))


def label_rules_check(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """The faulty rules of a rule table as a DataFrame ``(stage, target_column, seq, reason)``."""
    faults = check_rules(load_rules(rules), spark)
    schema = "stage string, target_column string, seq int, reason string"
    return spark.createDataFrame(faults, schema)


def missing_groups(spark: SparkSession, rules: Sequence[Rule]) -> list[tuple[str, str, int, str]]:
    """Regex rules whose replacement refers to a group that the pattern lacks."""
    compiled = spark.sparkContext._jvm.java.util.regex.Pattern.compile
    faulty = []
    for r in rules:
        named = [int(n) for n in re.findall(r"(?<!\\)\$(\d)", r.replacement or "")] if r.is_regex else []
        if named and max(named) > compiled(r.pattern).matcher("").groupCount():
            faulty.append((*r.key, "missing_group"))
    return faulty


def validated_rules(spark: SparkSession, rules: DataFrame) -> list[Rule]:
    """Load a rule table and raise :class:`RuleTableError` listing its faults, if any."""
    loaded = load_rules(rules)
    faults = check_rules(loaded, spark) or missing_groups(spark, loaded)
    if faults:
        shown = "; ".join(f"{s}/{c}/{q}: {why}" for s, c, q, why in faults[:20])
        raise RuleTableError(f"{len(faults)} faulty rule(s): {shown}")
    return loaded


def plan_steps(rules: Iterable[Rule], stage: str, column: str, chain: bool = True, dictionary: bool = True) -> list[Step]:
    """The ordered steps of one stage for one column.

    Chain rules are single steps; each dictionary group is one step at its
    smallest ``seq``. ``chain`` / ``dictionary`` select which kinds to keep.
    """
    mine = sorted((r for r in rules if r.stage == stage and r.target_column == column), key=lambda r: r.seq)
    steps: list[Step] = []
    groups: dict[str, list[Rule]] = {}
    for r in mine:
        if r.rule_group is None:
            if chain:
                steps.append(Step(r.seq, False, (r,), (r.seq,)))
        else:
            groups.setdefault(r.rule_group, []).append(r)
    if dictionary:
        for members in groups.values():
            first_at: dict[str, int] = {}
            last: dict[str, Rule] = {}
            for r in members:
                first_at.setdefault(r.pattern, r.seq)
                last[r.pattern] = r
            order = sorted(first_at, key=first_at.get)
            steps.append(Step(members[0].seq, True, tuple(last[p] for p in order), tuple(first_at[p] for p in order)))
    return sorted(steps, key=lambda s: s.seq)


def rewrite(acc: Column, rule: Rule, snapshot: Column | None = None) -> Column:
    """``acc`` with every match of ``rule`` replaced.

    With a ``snapshot`` the rule fires only if it matches the snapshot; a rule
    that does not fire replaces each match with itself, which leaves ``acc``
    unchanged without repeating it in the expression.
    """
    pattern = F.lit(rule.pattern)
    replacement = F.lit(rule.replacement)
    if rule.is_regex:
        if snapshot is not None:
            replacement = F.when(snapshot.rlike(rule.pattern), replacement).otherwise(F.lit("$0"))
        return F.regexp_replace(acc, pattern, replacement)
    if snapshot is not None:
        replacement = F.when(snapshot.contains(pattern), replacement).otherwise(pattern)
    return F.replace(acc, pattern, replacement)


def simple_regex(rule: Rule) -> tuple[re.Pattern, str] | None:
    """A regex rule as pattern and replacement for Python, None unless it surely means the same there."""
    if not SIMPLE_REGEX.fullmatch(rule.pattern or "") or not re.fullmatch(r"(?:[^$\\]|\$[1-9](?![0-9]))*", rule.replacement or ""):
        return None
    pattern = re.compile(re.sub(r"(\\.)|\.", lambda m: m[1] or JAVA_DOT, rule.pattern))
    if any(int(n) > pattern.groups for n in re.findall(r"\$(\d)", rule.replacement)):
        return None
    return pattern, re.sub(r"\$(\d)", r"\\g<\1>", rule.replacement)


def runs_in_batches(step: Step) -> bool:
    """Whether :func:`replace_in_batches` can run ``step``."""
    return all(not r.is_regex or not step.dictionary and simple_regex(r) for r in step.rules)


def replace_in_batches(steps: Sequence[Step]):
    """A column function that runs ``steps`` of plain-text and simple regex rules over batches of texts.

    The distinct texts of a batch are joined into one, so that a chain rule is a single
    search through all of them. They are joined by a byte that UTF-8 never uses, which no
    pattern can match.
    """
    end = b"\xff"
    plan = []
    for (dictionary, regex), run in groupby(steps, key=lambda s: (s.seq if s.dictionary else None, s.rules[0].is_regex)):
        rules = [r for s in run for r in s.rules if r.pattern]
        kind = "dictionary" if dictionary is not None else "regex" if regex else "plain"
        plan.append((kind, [simple_regex(r) if regex else (r.pattern.encode(), r.replacement.encode()) for r in rules]))

    def chain(text: bytes, rules: list[tuple[bytes, bytes]]) -> bytes:
        for pattern, replacement in rules:
            text = text.replace(pattern, replacement)
        return text

    def regex_chain(text: bytes, rules: list[tuple[re.Pattern, str]]) -> bytes:
        decoded = text.decode("utf-8", "surrogateescape")
        for pattern, replacement in rules:
            decoded = pattern.sub(replacement, decoded)
        return decoded.encode("utf-8", "surrogateescape")

    def run(texts: pa.Array) -> pa.Array:
        batch = texts.dictionary_encode()
        found = batch.dictionary.cast(pa.binary()).to_pylist()
        for kind, rules in plan:
            joined = end.join(found)
            if kind == "dictionary":
                present = [rule for rule in rules if rule[0] in joined]
                found = [chain(text, [rule for rule in present if rule[0] in text]) for text in found] if present else found
                continue
            apply = regex_chain if kind == "regex" else chain
            if joined.count(end) == len(found) - 1:
                found = apply(joined, rules).split(end)
            else:
                found = [apply(text, rules) for text in found]
        return pa.array(found, pa.binary()).cast(texts.type, safe=False).take(batch.indices)

    return F.arrow_udf(run, T.StringType())


def apply_steps(df: DataFrame, column: str, steps: Sequence[Step], out: str | None = None) -> DataFrame:
    """Run ``steps`` over ``column``, writing the result to ``out`` (default: in place).

    Long runs of steps that :func:`runs_in_batches` accepts work on batches. Of the others, consecutive chain
    rules nest into one expression; each dictionary step first materialises the value
    it tests against as a snapshot column.
    """
    out = out or column
    snap = f"_gl_snap_{out}"
    acc = F.col(column)
    for batches, run in groupby(steps, key=runs_in_batches):
        run = list(run)
        if batches and sum(len(s.rules) for s in run) >= BATCH_RULES:
            acc = replace_in_batches(run)(acc)
            continue
        for step in run:
            if not step.dictionary:
                acc = rewrite(acc, step.rules[0])
                continue
            df = df.withColumn(snap, acc)
            acc = F.col(snap)
            for rule in step.rules:
                acc = rewrite(acc, rule, F.col(snap))
    df = df.withColumn(out, acc)
    return df.drop(snap) if snap in df.columns else df


def glossary_stages(df: DataFrame, rules: Sequence[Rule], stage: str, columns: Sequence[str] = LABELS, sources: dict[str, str] | None = None) -> DataFrame:
    """Apply every rule of ``stage`` to each of ``columns`` with that column's own rules.

    ``sources`` optionally maps a target column to the input column it is
    computed from; the result is written under the target name.
    """
    for c in columns:
        src = (sources or {}).get(c, c)
        steps = plan_steps(rules, stage, c)
        df = apply_steps(df, src, steps, out=c) if steps or src != c else df
        if not steps and src != c:
            df = df.withColumn(c, F.col(src))
    return df


def glossary_dictionary(df: DataFrame, rules: Sequence[Rule], stage: str = "translate", columns: Sequence[str] = LABELS, sources: dict[str, str] | None = None) -> DataFrame:
    """Apply only the dictionary groups of ``stage``, in the order of their smallest ``seq``."""
    for c in columns:
        src = (sources or {}).get(c, c)
        df = apply_steps(df, src, plan_steps(rules, stage, c, chain=False), out=c)
    return df


def glossary_chain(df: DataFrame, rules: Sequence[Rule], stage: str = "translate", columns: Sequence[str] = LABELS, sources: dict[str, str] | None = None) -> DataFrame:
    """Apply only the chain rules of ``stage`` (null ``rule_group``), each on the previous output."""
    for c in columns:
        src = (sources or {}).get(c, c)
        df = apply_steps(df, src, plan_steps(rules, stage, c, dictionary=False), out=c)
    return df


def _python_rule(rule: Rule):
    """The rule as a Python function on one text (Java ``$n`` group references become Python ones)."""
    if rule.is_regex:
        pattern = re.compile(rule.pattern)
        replacement = re.sub(r"\$(\d+)", r"\\g<\1>", rule.replacement.replace("\\", "\\\\"))
        return (lambda s: pattern.search(s) is not None), (lambda s: pattern.sub(replacement, s))
    p, r = rule.pattern, rule.replacement
    return (lambda s: p in s), (lambda s: s.replace(p, r) if p else s)


def rule_hits(texts: DataFrame, value: str, weight: str, steps_by_target: dict[str, Sequence[Step]], target: str = "target_column") -> DataFrame:
    """``(target_column, seq, lines)``: summed ``weight`` of the texts each rule changed.

    ``texts`` holds distinct texts with their line counts; each task traces its
    texts through the rules of their column, one rule at a time, and emits one
    partial count per rule it saw fire; Spark then sums the partial counts. A
    dictionary rule counts under the ``seq`` of its pattern's first row and
    only when it fired and changed the text.
    """
    import pandas as pd

    plans = {
        t: [(step.dictionary, [(seq, *_python_rule(rule)) for rule, seq in zip(step.rules, step.sources)]) for step in steps]
        for t, steps in steps_by_target.items()
    }

    def trace(batches):
        for batch in batches:
            counts: dict[tuple[str, int], int] = {}
            for t, text, w in zip(batch[target], batch[value], batch[weight]):
                if text is None or t not in plans:
                    continue
                cur = text
                for dictionary, rules in plans[t]:
                    snap = cur
                    for seq, matches, apply in rules:
                        if dictionary and not matches(snap):
                            continue
                        nxt = apply(cur)
                        if nxt != cur:
                            counts[(t, seq)] = counts.get((t, seq), 0) + int(w)
                        cur = nxt
            yield pd.DataFrame([(t, q, n) for (t, q), n in counts.items()], columns=[target, "seq", "lines"])

    hits = texts.select(target, value, weight).mapInPandas(trace, f"{target} string, seq int, lines bigint")
    return hits.groupBy(target, "seq").agg(F.sum("lines").alias("lines"))
