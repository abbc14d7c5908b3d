"""Ledgers, gaps and settlements against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from grandlivre import queries
from grandlivre.operators import checks as ck
from grandlivre.operators import running as rn
from grandlivre.operators import subledger as sb
from grandlivre.operators import vendors as vd
from grandlivre.scratch import stored

DAY = dt.date(2019, 1, 1)


def test_gaps_cross_range_borders(spark):
    rng = random.Random(2)
    used = {(j, rng.randrange(10**6)) for j in ("A", None, "B") for _ in range(300)}
    rows = [(j, str(n)) for j, n in used] + [("A", "x1"), ("A", None), ("C", "7"), ("B", "0" * 3 + "5"), ("B", "9" * 19)]
    df = spark.createDataFrame(rows, "JournalCode string, EcritureNum string")
    numbers = defaultdict(set)
    for j, n in used | {("B", 5)}:
        numbers[j].add(n)
    want = {(j, a + 1, b - 1, b - a - 1) for j, ns in numbers.items() for a, b in zip(sorted(ns), sorted(ns)[1:]) if b - a > 1}
    for tasks in (1, 7, 40):
        assert {tuple(r) for r in rn.entry_number_gaps(df, tasks).collect()} == want


def test_busy_account_spreads_over_tasks(spark):
    rng = random.Random(4)
    columns = "source string, line_id bigint, CompteNum string, CompteLib string, EcritureDate date, EcritureNum string, Debit decimal(18,2), Credit decimal(18,2)"
    rows = []
    for n in range(500):
        amount = Decimal(rng.randrange(-999, 999)) / 100
        account = rng.choice(["401", "401", "401", None, "512", f"6{n}"])
        rows.append(("posted", n, account, "x", rng.choice([None, DAY, DAY + dt.timedelta(n % 9)]), str(n % 50), max(amount, Decimal(0)), max(-amount, Decimal(0))))
    got = rn.account_ledger(spark.createDataFrame(rows, columns), tasks=9).collect()
    found = {r.line_id: (r.position, r.balance) for r in got}
    want, count, balance = {}, defaultdict(int), defaultdict(Decimal)
    for r in sorted(rows, key=lambda r: (r[4] is None, r[4] or DAY, int(r[5]), r[1])):
        count[r[2]] += 1
        balance[r[2]] += r[6] - r[7]
        want[r[1]] = (count[r[2]], balance[r[2]])
    assert found == want


def test_last_balance_is_the_trial_balance(spark, odd):
    lines = queries.account_ledger(spark, odd)
    last = lines.groupBy("CompteNum").agg(F.max_by("balance", "position").alias("balance"))
    trial = queries.trial_balance(spark, odd).select("CompteNum", "balance")
    assert last.exceptAll(trial).count() == 0 and trial.exceptAll(last).count() == 0


def test_double_invoices_across_buckets_and_equal_documents(spark):
    rng = random.Random(8)
    rows = [
        (n, "FR01", rng.choice(["1", "1.0", "2"]), "KR", rng.choice(["D1", "D2", f"D{n}"]), rng.choice(["A-1", "a1", "--", None]), DAY + dt.timedelta(rng.randrange(200)), Decimal(rng.choice([-5, -6])))
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "item_id bigint, company_code string, vendor_no string, doc_type string, doc_number string, invoice_no string, doc_date date, amount decimal(18,2)")
    want = {}
    for b in rows:
        earlier = [a for a in rows if a[2][0] == b[2][0] and a[7] == b[7] and a[4] != b[4] and 0 <= (b[6] - a[6]).days <= 10 and (a[6], a[0]) < (b[6], b[0])]
        if earlier:
            a = max(earlier, key=lambda a: (a[6], a[0]))
            bare = [None if x[5] in (None, "--") else "a1" for x in (a, b)]
            want[b[0]] = (a[0], (b[6] - a[6]).days, None if None in bare else True)
    got = {r.item_id: (r.earlier_item_id, r.days, r.same_number) for r in sb.double_invoices(df).collect()}
    assert got == want


def settle(items):
    """Lettering by the plain rules: item_id -> (group_id, rule)."""
    out, parties = {}, defaultdict(list)
    for i in items:
        if i[2] is not None and i[5]:
            parties[i[1], i[2].removesuffix(".0")].append(i)
    for free in parties.values():
        free.sort(key=lambda i: (i[4] is None, i[4] or DAY, i[0]))

        def close(group, rule, out=out):
            out.update({i[0]: (min(g[0] for g in group), rule) for i in group})

        for number in {i[3] for i in free} - {None}:
            group = [i for i in free if i[3] == number]
            if len(group) > 1 and sum(i[5] for i in group) == 0:
                close(group, "reference")
        free = [i for i in free if i[0] not in out]
        for size in {abs(i[5]) for i in free}:
            for pair in zip([i for i in free if i[5] == -size], [i for i in free if i[5] == size]):
                close(pair, "amount")
        run = []
        for i in (i for i in free if i[0] not in out):
            run.append(i)
            for start in range(len(run)):
                if sum(x[5] for x in run[start:]) == 0:
                    close(run[start:], "run")
                    run = []
                    break
    return out


def test_lettering_proposals_equal_plain_rules(spark):
    from grandlivre.session import new_work_dir

    rng = random.Random(6)
    items = [
        (n, rng.choice(["FR01", None]), rng.choice(["1", "1.0", "2", "2", None]), rng.choice([None, None, f"R{n // 9}"]), rng.choice([None, DAY + dt.timedelta(n % 30)]), rng.choice([None, *map(Decimal, range(-9, 12))]))
        for n in range(400)
    ]
    items += [(500 + n, "FR01", "1", f"S{n // 3}", DAY, Decimal([4, 5, -9][n % 3])) for n in range(12)]
    df = spark.createDataFrame(items, "item_id bigint, company_code string, vendor_no string, invoice_no string, doc_date date, amount decimal(18,2)")
    got = {r.item_id: (r.group_id, r.rule) for r in sb.lettering_proposals(df, lambda t, name: stored(t, new_work_dir(spark, name))).collect()}
    want = settle(items)
    assert {rule for _, rule in want.values()} == {"reference", "amount", "run"}
    assert got == want


def test_vendor_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abeilmnorst", k=rng.randint(2, 6)))
    vendors = [(str(n), " ".join(word() for _ in range(rng.randint(1, 3))).title(), n) for n in range(80)]
    vendors += [("90", vendors[3][1].upper(), 90), ("7", None, 91), ("91", "ab", 92), ("92", " ", 93), (None, "Nobody", 94)]
    typed = [None, "", "  ", "AB", "zz", "Nothing like it"]
    for _ in range(120):
        name = list(rng.choice(vendors[:80])[1])
        for _ in range(rng.randint(0, 3)):
            name[rng.randrange(len(name))] = rng.choice("abe  ")
        typed.append("".join(name))
    items = [(name, rng.choice([None, "x", "555.0", "5.0"])) for name in typed for _ in range(2)]
    known = {n: name for n, name, _ in vendors if n is not None}
    plain = lambda s: " ".join(s.lower().split())
    parts = lambda s: {s[i : i + 3] for i in range(max(len(s) - 2, 1))} - {""}
    want = {}
    for name, number in items:
        if name is None or number == "5.0":
            continue
        if name in want:
            want[name][0] += 1
            continue
        a, best = parts(plain(name)), None
        for n, other in known.items():
            b = parts(plain(other)) if other else set()
            if a and b and 2 * len(a & b) >= len(a | b):
                best = min(best or (0, "", ""), (-len(a & b) / len(a | b), n, other))
        want[name] = [1, best]
    found = vd.vendor_suggestions(
        spark.createDataFrame(items, "vendor_name string, vendor_no string"), spark.createDataFrame(vendors, "vendor_no string, vendor_name string, row_no bigint")
    ).collect()
    assert {r.vendor_name: [r["items"], r.vendor_no and (-r.similarity, r.vendor_no, r.suggested_name)] for r in found} == want
    assert len(found) == len(want) and sum(best is not None for _, best in want.values()) > 40


def test_vendor_ageing(spark, tmp_path):
    closing = dt.date(2019, 9, 30)
    before = lambda days: closing - dt.timedelta(days)
    rows = [
        (1, "FR01", "7.0", "A", before(200), before(0), -10),
        (2, "FR01", "7", "B", before(200), before(1), -20),
        (3, "FR01", "7", "C", before(200), before(30), -40),
        (4, "FR01", "7", "D", before(200), before(31), -80),
        (5, "FR01", "7", "E", before(90), None, -160),
        (6, "FR01", "7", "F", before(91), None, -320),
        (7, "FR01", "7", "G", before(5), None, 3),
        (8, "FR01", "7", "H", before(9), None, -500),
        (9, "FR01", "7", "H", before(8), None, 500),  # settles the one before
        (10, "FR01", "7", "A", before(-1), None, 10),  # after the closing date
        (11, "FR01", None, "I", before(5), None, -6),
        (12, "FR01", None, "I", before(5), None, 6),
        (13, None, "8", None, None, None, -6),
        (14, None, "9", None, before(3), before(-60), -6),
        (15, "FR02", "9", None, before(3), None, 0),
    ]
    rows = [(*r[:-1], Decimal(r[-1])) for r in rows]
    items = spark.createDataFrame(rows, "item_id bigint, company_code string, vendor_no string, invoice_no string, doc_date date, due_date date, amount decimal(18,2)")
    vendors = spark.createDataFrame([("7", "Old", 1), ("7.0", "Seven", 2)], "vendor_no string, vendor_name string, row_no bigint")
    found = sb.vendor_ageing(items, vendors, closing, lambda df, name: stored(df, f"{tmp_path}/{name}")).collect()
    assert {tuple(r)[:4]: [int(x) for x in tuple(r)[4:]] for r in found} == {
        ("FR01", "7", "Seven", 7): [10, 60, 80, 160, 320, 3, 627],
        ("FR01", None, None, 2): [0, 6, 0, 0, 0, 6, 0],
        (None, "9", None, 1): [6, 0, 0, 0, 0, 0, 6],
    }


def test_open_items_without_a_code_spread_over_tasks(spark):
    rows = [(i, None if i % 2 else "A", 1 if i % 4 else -1) for i in range(8000)] + [(9000, "", 5), (9001, "B", None)]
    lines = spark.createDataFrame(rows, "line_id long, assignment string, amount long").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = ck.open_items(lines, ck.lettering_check(lines)).select("line_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.line_id for r in found) == [i for i in range(8000) if i % 2] + [9000]
    assert max(Counter(r.task for r in found).values()) < 1000
