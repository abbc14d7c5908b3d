"""Drop lines that recur across documents, with their variable fields.

Lines descend a tree of fixed depth: by their number of tokens, then by their
leading tokens. Tokens with digits count as variable from the start. In a leaf,
the most common token of each position makes the leaf's template; a line
belongs to it when most of its tokens agree, so other fields may vary too. Some
agreeing words must stand behind the leading ones: lines that merely begin alike are
different sentences. A template found in
many documents is boilerplate: its lines stay in the first document that has them and
leave all others. A whole passage needs only two documents, as it never recurs by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready, text_of, written

#: A whole token with a digit in it, tried at the start of tokens only.
VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


#: Fewest agreeing tokens behind the leading ones in a template's lines, and fewest words without digits in a dropped line.
TELLING = 2
WORDS = 2


def masked(line: Column) -> Column:
    """The line with single spaces, and each token with a digit in it as ``#``."""
    return F.regexp_replace(F.trim(F.regexp_replace(line, r"\s+", " ")), VARIABLE, "#")


def n_tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def n_words(line: Column) -> Column:
    """Tokens of a masked line that are no variable fields, counted as one when there are none."""
    return n_tokens(F.trim(F.replace(F.replace(line, F.lit("# "), F.lit("")), F.lit("#"), F.lit(""))))


def form(line: Column) -> Column:
    """Identifies a masked line."""
    return F.xxhash64(line)


def leaf(line: Column, depth: int) -> Column:
    """The tree node of a masked line: token count and leading tokens."""
    return F.xxhash64(n_tokens(line), F.substring_index(line, " ", depth))


def recurring_forms(lines: DataFrame, min_docs: int, alike: float, depth: int, passage_docs: int) -> DataFrame:
    """Forms of lines to drop, and the first document of each one's template.

    ``lines`` has doc_id and the masked line, each pair once, with its form, its leaf and whether it is a passage.
    """
    forms = written(lines.groupBy("form", "leaf", "passage").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")), "forms")
    enough = F.col("n") >= F.when(F.col("passage"), passage_docs).otherwise(min_docs)
    same = forms.where(enough).select("form", "first")

    # Leaves whose other lines are enough documents together may hold a template with more variable fields.
    rest = forms.where(~enough)
    full = written(rest.groupBy("leaf").agg(F.sum("n").alias("total")).where(F.col("total") >= min_docs), "leaves")
    loose = written(lines.join(full, "leaf").join(same.select("form"), "form", "left_anti"), "loose")
    tokens = loose.select("leaf", "form", "doc_id", F.posexplode(F.split("line", " ")).alias("at", "token"))
    common = tokens.groupBy("leaf", "at", "token").agg(F.count(F.lit(1)).alias("n")).groupBy("leaf", "at").agg(F.max_by("token", F.struct("n", "token")).alias("usual"))
    agrees = F.col("token") == F.col("usual")
    tells = F.count_if(agrees & (F.col("at") >= depth) & (F.col("token") != "#"))
    fits = tokens.join(common, ["leaf", "at"]).groupBy("leaf", "form", "doc_id").agg(F.avg(agrees.cast("double")).alias("fit"), tells.alias("tells"))
    members = fits.where((F.col("fit") >= alike) & (F.col("tells") >= TELLING))
    members = written(members.select("leaf", "form", "doc_id"), "members")
    found = members.groupBy("leaf").agg(F.countDistinct("doc_id").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_docs)
    varied = members.select("leaf", "form").distinct().join(found.select("leaf", "first"), "leaf").select("form", "first")
    return same.unionByName(varied)


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 10, min_tokens: int = 4, depth: int = 3, alike: float = 0.75, passage_tokens: int = 50, passage_docs: int = 2
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` documents, and passages found in ``passage_docs``.

    The first of these documents (smallest doc_id) keeps its lines. Lines of
    fewer than ``min_tokens`` tokens always stay, as short ones recur by chance; so do rows
    of numbers. A line of ``passage_tokens`` or more is a passage. Where whole documents are
    deduplicated next, ``passage_docs`` may be as high as ``min_docs``, so that copies stay
    alike until then.
    Returns the columns of ``docs`` with the remaining lines as ``text``, and
    ``n_lines`` and ``dropped_lines`` (columns of these names are replaced). Rows
    without recurring lines come back unchanged, null texts included; so do
    rows with a null doc_id. Rows that repeat a doc_id count as one document.
    """
    ready(docs.sparkSession)
    lines = F.split(text_of(docs), "\n")
    long_lines = F.filter(F.transform(lines, masked), lambda x: (n_tokens(x) >= min_tokens) & (n_words(x) >= WORDS))
    each = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.array_distinct(long_lines)).alias("line"))
    keyed = written(each.select("doc_id", "line", form(F.col("line")).alias("form"), leaf(F.col("line"), depth).alias("leaf"), (n_tokens(F.col("line")) >= passage_tokens).alias("passage")), "lines")
    dropped = written(recurring_forms(keyed, min_docs, alike, depth, passage_docs), "recurring")
    hits = keyed.select("doc_id", "form").join(dropped, "form").where(F.col("doc_id") != F.col("first"))
    gone = written(hits.groupBy("doc_id").agg(F.collect_set("form").alias("gone")).withColumnRenamed("doc_id", "gone_id"), "gone")

    stays = lambda x: ~F.array_contains("gone", form(masked(x)))
    kept = F.when(F.col("gone").isNull(), lines).otherwise(F.filter(lines, stays))
    others = [c for c in docs.columns if c not in ("n_lines", "dropped_lines", "text")]
    # Merged at every size: the texts are dealt out once, and the cost follows the input.
    joined = docs.join(gone.hint("merge"), docs["doc_id"] == F.col("gone_id"), "left")
    # Exploding one array makes Spark work out the kept lines once, whatever later steps ask of them.
    result = joined.select(*others, "text", F.size(lines).alias("n_lines"), F.explode(F.array(kept)).alias("kept_lines"))
    text = F.when(F.size("kept_lines") < F.col("n_lines"), F.array_join("kept_lines", "\n")).otherwise(F.col("text"))
    order = [c if c != "text" else text.alias("text") for c in docs.columns if c not in ("n_lines", "dropped_lines")]
    return result.select(*order, "n_lines", (F.col("n_lines") - F.size("kept_lines")).alias("dropped_lines"))
