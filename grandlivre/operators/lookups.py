"""Lookups through the mapping master files.

Every master file is first reduced to one row per key, the highest ``row_no``
winning (:func:`mapping_table`), so a lookup can never multiply ledger lines.

Two join strategies, both checked against the actual size of the reduced map:

* Configuration maps (journal codes, header texts) are turned into a map
  literal after a bounded read, so the lookup is a plain projection with no
  join at all; beyond the bound they are joined like the growing maps.
* Growing maps (accounts, vendors) are broadcast only when the reduced map is
  proven small (:func:`sized_broadcast`); otherwise a regular join runs and
  adaptive execution splits skewed ledger keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string

# Upper bounds for shipping a reduced map to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Upper bound for turning a reduced map into an expression literal, which Spark searches entry by entry for each line.
LITERAL_MAX_ENTRIES = 50


def mapping_table(df: DataFrame, key: str, values: list[str], order: str = "row_no", repair_key: bool = False) -> DataFrame:
    """One row per non-null key; among repeated keys the highest ``order`` wins.

    Returns ``key``, ``values`` and ``order`` of the winning row, nulls kept.
    With ``repair_key`` one trailing '.0' is removed from the key first. This is
    a partial-then-final aggregate, so a hot key is combined map-side.
    """
    k = id_to_string(F.col(key)) if repair_key else F.col(key)
    keyed = df.select(k.alias(key), *values, order).where(F.col(key).isNotNull())
    win = F.max_by(F.struct(*[F.col(v) for v in values], F.col(order)), F.col(order))
    return keyed.groupBy(key).agg(win.alias("_w")).select(key, *[F.col(f"_w.{v}").alias(v) for v in values + [order]])


def account_table(accounts: DataFrame) -> DataFrame:
    return mapping_table(accounts, "gl_account", ["target_prefix", "target_label"], repair_key=True)


def vendor_table(vendors: DataFrame) -> DataFrame:
    return mapping_table(vendors, "vendor_no", ["vendor_name"], repair_key=True)


def journal_table(journals: DataFrame) -> DataFrame:
    return mapping_table(journals, "journal_code", ["journal_label"])


def header_table(headers: DataFrame) -> DataFrame:
    return mapping_table(headers, "header_text", ["journal_label"])


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` of text.

    The check is one small aggregate over ``df``. Beyond the bound the frame is
    returned unhinted and the planner picks a shuffled join.
    """
    strings = [F.coalesce(F.length(F.col(f.name)), F.lit(0)) for f in df.schema.fields if f.dataType.simpleString() == "string"]
    width = sum(strings[1:], strings[0]) if strings else F.lit(0)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width + F.lit(16 * len(df.columns))), F.lit(0)).alias("b")).first()
    if stats["n"] <= max_rows and stats["b"] <= max_bytes:
        return F.broadcast(df)
    return df


def literal_lookup(table: DataFrame, key: str, value: str, max_entries: int = LITERAL_MAX_ENTRIES) -> Column:
    """A ``map<string,string>`` literal of a reduced map, read with a row bound.

    Raises when the map holds more than ``max_entries`` keys, so it can only be
    used for fixed configuration tables.
    """
    rows = table.select(key, value).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"mapping on {key} exceeds {max_entries} entries; use a join instead")
    if not rows:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for r in rows:
        pairs += [F.lit(r[0]), F.lit(r[1]).cast("string")]
    return F.create_map(*pairs)


def literal_or_table(table: DataFrame, key: str, value: str, max_entries: int = LITERAL_MAX_ENTRIES) -> Column | DataFrame:
    """A map literal of a reduced map when it has at most ``max_entries`` keys, else the reduced table.

    The table form is joined instead (broadcast only under the measured size
    bound of :func:`sized_broadcast`).
    """
    try:
        return literal_lookup(table, key, value, max_entries)
    except ValueError:
        return sized_broadcast(table.select(F.col(key).alias("_map_key"), F.col(value).alias("_map_value")))


def replace_by(df: DataFrame, mapping: Column | DataFrame, c: str) -> DataFrame:
    """Replace ``c`` by its mapped value where one exists (non-null); otherwise keep it."""
    if isinstance(mapping, Column):
        return df.withColumn(c, replace_if_mapped(mapping, c))
    joined = df.join(mapping, df[c] == mapping["_map_key"], "left")
    return joined.withColumn(c, F.coalesce(F.col("_map_value"), F.col(c))).drop("_map_key", "_map_value")


def lookup(mapping: Column, key: Column | str) -> Column:
    """The mapped value of ``key``, null on a miss or a null key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNotNull(), F.try_element_at(mapping, k))


def replace_if_mapped(mapping: Column, c: Column | str) -> Column:
    """The mapped value when ``c`` is a key with a non-null value, else ``c`` unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(lookup(mapping, col), col)


@dataclass(frozen=True)
class Lookups:
    """The reduced master files of one run, prepared once and shared by every step.

    ``accounts`` and ``vendors`` are reduced tables (broadcast-hinted only when
    their measured size allows it); ``journals`` and ``headers`` are map
    literals of the small configuration tables.
    """

    accounts: DataFrame
    vendors: DataFrame
    journals: Column | DataFrame
    headers: Column | DataFrame


def prepare_lookups(accounts: DataFrame, vendors: DataFrame, journals: DataFrame, headers: DataFrame, broadcast_check: bool = True) -> Lookups:
    acc = account_table(accounts).select(
        F.col("gl_account").alias("_acct_key"), F.col("target_prefix").alias("_acct_prefix"), F.col("target_label").alias("_acct_label")
    )
    ven = vendor_table(vendors).select(F.col("vendor_no").alias("_vend_key"), F.col("vendor_name").alias("_vend_name"))
    if broadcast_check:
        acc, ven = sized_broadcast(acc), sized_broadcast(ven)
    return Lookups(
        accounts=acc,
        vendors=ven,
        journals=literal_or_table(journal_table(journals), "journal_code", "journal_label"),
        headers=literal_or_table(header_table(headers), "header_text", "journal_label"),
    )


def _account_table(accounts: DataFrame | Lookups, broadcast_check: bool) -> DataFrame:
    if isinstance(accounts, Lookups):
        return accounts.accounts
    table = account_table(accounts).select(
        F.col("gl_account").alias("_acct_key"), F.col("target_prefix").alias("_acct_prefix"), F.col("target_label").alias("_acct_label")
    )
    return sized_broadcast(table) if broadcast_check else table


def _vendor_table(vendors: DataFrame | Lookups, broadcast_check: bool) -> DataFrame:
    if isinstance(vendors, Lookups):
        return vendors.vendors
    table = vendor_table(vendors).select(F.col("vendor_no").alias("_vend_key"), F.col("vendor_name").alias("_vend_name"))
    return sized_broadcast(table) if broadcast_check else table


def map_accounts(df: DataFrame, accounts: DataFrame | Lookups, account_col: str = "CompteNum", broadcast_check: bool = True) -> DataFrame:
    """Audit account number and name from the account master file, in one join.

    ``account_col`` holds the source account. Let ``a`` be it with one trailing
    '.0' removed. ``CompteNum`` becomes the French prefix followed by ``a``
    (601 and 5001 give 6015001) and ``account_mapped`` is true when the winning
    row has a prefix; otherwise ``CompteNum`` is ``a``. ``CompteLib`` is the
    French name, or ``a`` when there is none. A null account stays null.
    """
    table = _account_table(accounts, broadcast_check)
    a = id_to_string(F.col(account_col))
    joined = df.withColumn("_acct", a).join(table, F.col("_acct") == F.col("_acct_key"), "left")
    mapped = F.col("_acct_prefix").isNotNull()
    return joined.withColumns(
        {
            "CompteNum": F.when(mapped, F.concat(F.col("_acct_prefix"), F.col("_acct"))).otherwise(F.col("_acct")),
            "CompteLib": F.coalesce(F.col("_acct_label"), F.col("_acct")),
            "account_mapped": F.coalesce(mapped, F.lit(False)),
        }
    ).drop("_acct", "_acct_key", "_acct_prefix", "_acct_label")


def journal_header_lookup(df: DataFrame, headers: DataFrame | Lookups, c: str = "JournalLib") -> DataFrame:
    """Replace a label that equals a known header text by its French journal label."""
    mapping = headers.headers if isinstance(headers, Lookups) else literal_or_table(header_table(headers), "header_text", "journal_label")
    return replace_by(df, mapping, c)


def journal_code_lookup(df: DataFrame, journals: DataFrame | Lookups, c: str = "JournalLib") -> DataFrame:
    """Replace a label that equals a journal code by that code's French label, once."""
    mapping = journals.journals if isinstance(journals, Lookups) else literal_or_table(journal_table(journals), "journal_code", "journal_label")
    return replace_by(df, mapping, c)


def vendor_lookup(df: DataFrame, vendors: DataFrame | Lookups, offset_col: str = "CompAuxLib", prefix: str = "F", broadcast_check: bool = True) -> DataFrame:
    """Vendor name of the offsetting account, and the auxiliary number built from it.

    ``CompAuxLib`` is the winning vendor name for the offset account (one
    trailing '.0' removed), null on a miss; ``CompAuxNum`` is ``prefix`` plus
    that name, null when the name is null.
    """
    table = _vendor_table(vendors, broadcast_check)
    # Lines without an offset account get keys of their own that match nothing, so a shuffled join spreads them.
    unmatched = F.concat(F.lit("\x00"), F.xxhash64(*df.columns).cast("string"))
    joined = df.withColumn("_offs", F.coalesce(id_to_string(F.col(offset_col)), unmatched)).join(table, F.col("_offs") == F.col("_vend_key"), "left")
    return joined.withColumns(
        {"CompAuxLib": F.col("_vend_name"), "CompAuxNum": F.concat(F.lit(prefix), F.col("_vend_name"))}
    ).drop("_offs", "_vend_key", "_vend_name")
