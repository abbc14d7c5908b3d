"""Both audit profiles stated as plain Python over single lines, to test the Spark plans with."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import pandas as pd

LABELS = ["EcritureLib", "JournalLib", "PieceRef"]
TEXTS = ["JournalCode", "JournalLib", "EcritureNum", "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib", "PieceRef", "EcritureLib", "EcritureLet", "MontantDevise", "Idevise"]


def join(*parts, by=""):
    return by.join(p for p in parts if p is not None)


def strip_digits(text, fill=""):
    end = next((i for i, c in enumerate(text) if unicodedata.category(c) != "Nd"), len(text))
    return fill + text[end:] if end else text


def strip_leading(text):
    text = strip_digits(text).lstrip()
    start = next((i for i, c in enumerate(text) if c == "_" or c.isalpha() or c.isnumeric()), len(text))
    return text[start:]


def scrub(text):
    for placeholder in (" NaT ", " NAN ", " nan ", " nannan "):
        text = text.replace(placeholder, "")
    return text


def read(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


def winners(rows: list[dict], key: str, repair: bool = False) -> dict:
    """The row with the highest row_no for each key."""
    out = {}
    for row in sorted(rows, key=lambda r: r["row_no"]):
        if row[key] is not None:
            out[row[key].removesuffix(".0") if repair else row[key]] = row
    return out


class Profiles:
    def __init__(self, folder: str) -> None:
        self.accounts = winners(read(folder, "account_map"), "gl_account", True)
        self.vendors = winners(read(folder, "vendor_map"), "vendor_no", True)
        self.journals = winners(read(folder, "journal_map"), "journal_code")
        self.headers = winners(read(folder, "header_map"), "header_text")
        self.rules = sorted(read(folder, "label_rules"), key=lambda r: r["seq"])
        posted, parked = read(folder, "ledger_posted"), read(folder, "ledger_parked")
        numbers = {r["doc_number"] for r in posted}
        lines = [("posted", r) for r in posted] + [("parked", r) for r in parked if r["doc_number"] not in numbers]
        self.lines = [(source, r) for source, r in lines if r["amount"] is not None]
        self.translate = cache(self._translate)

    def _translate(self, stage: str, column: str, text: str) -> str:
        mine = [r for r in self.rules if r["stage"] == stage and r["target_column"] == column]
        steps = {}
        for r in mine:
            steps.setdefault(r["rule_group"] or ("chain", r["seq"]), []).append(r)
        for rules in steps.values():
            before, patterns = text, {}
            for r in rules:
                patterns[r["pattern"]] = r
            for pattern, r in patterns.items():
                if r["is_regex"]:
                    if re.search(pattern, before):
                        text = re.sub(pattern, re.sub(r"\$(\d)", r"\\\1", r["replacement"]), text)
                elif pattern in before:
                    text = text.replace(pattern, r["replacement"])
        return text

    def journal(self, label):
        found = self.journals.get(label)
        return found["journal_label"] if found and found["journal_label"] is not None else label

    def on_labels(self, row, change, columns=LABELS):
        row.update({c: change(c, row[c]) for c in columns if row[c] is not None})

    def mapped(self, source: str, r: dict, profile: str) -> dict:
        account = r["gl_account"] and r["gl_account"].removesuffix(".0")
        known = self.accounts.get(account, {"target_prefix": None, "target_label": None})
        vendor = self.vendors.get(r["offset_account"] and r["offset_account"].removesuffix(".0"), {"vendor_name": None})["vendor_name"]
        label = r["header_text"] if r["header_text"] is not None else r["doc_type"]
        header = self.headers.get(label)
        label = self.journal(header["journal_label"] if header and header["journal_label"] is not None else label)
        text = r["item_text"]
        if profile == "full" and text is not None:
            text = re.sub(" {2,}", " ", text)
        if text is None:
            text = join(label, vendor, by=" de ") if vendor is not None else join(label, r["doc_number"])
        lettered = profile == "basic"
        return {
            "source": source, "line_id": r["line_id"], "JournalCode": r["doc_type"], "JournalLib": label, "EcritureNum": r["doc_number"], "EcritureDate": r["posting_date"],
            "CompteNum": account if account is None else join(known["target_prefix"], account), "CompteLib": account if known["target_label"] is None else known["target_label"],
            "CompAuxNum": None if vendor is None else "F" + vendor, "CompAuxLib": vendor, "PieceRef": r["reference"], "PieceDate": r["doc_date"],
            "EcritureLib": text if profile == "full" else strip_digits(text), "Debit": max(r["amount"], 0), "Credit": min(r["amount"], 0),
            "EcritureLet": r["assignment"] if lettered else "", "DateLet": r["entry_date"] if lettered and r["assignment"] is not None else None,
            "ValidDate": r["entry_date"], "MontantDevise": "", "Idevise": "",
        }

    def repaired(self, row: dict) -> None:
        if (row["JournalLib"] or "").isnumeric():
            row["JournalLib"] = row["JournalCode"]
        row["JournalLib"] = self.journal(row["JournalLib"])
        self.on_labels(row, lambda c, t: self.translate("fixup", c, t))
        if row["PieceRef"] is None:
            row["PieceRef"] = join(row["JournalLib"], row["PieceDate"] and row["PieceDate"].strftime("%Y%m%d"), by=" ")
        if row["EcritureLib"].isnumeric():
            row["EcritureLib"] = join(row["JournalLib"], row["EcritureNum"])
        row["Credit"] = -row["Credit"]

    def basic(self, source: str, line: dict) -> dict:
        row = self.mapped(source, line, "basic")
        self.on_labels(row, lambda c, t: self.translate("translate", c, t).replace("/", ""))
        self.on_labels(row, lambda c, t: scrub(t.replace("-", "") if c == "EcritureLib" else t))
        self.repaired(row)
        row["EcritureLib"] = row["EcritureLib"].upper()
        return row

    def full(self, source: str, line: dict) -> dict[str, dict]:
        """The line after each stage of the full profile."""
        row = self.mapped(source, line, "full")
        out = {"ledger_mapping": dict(row)}
        self.on_labels(row, lambda c, t: scrub(self.translate("translate", c, t)))
        out["label_translation"] = dict(row)
        self.repaired(row)
        self.on_labels(row, lambda c, t: t.upper())
        out["label_repair"] = dict(row)
        if row["EcritureLib"].isnumeric():
            row["EcritureLib"] = row["JournalLib"]
        if (row["EcritureLib"] or "").startswith("5"):
            row["EcritureLib"] = row["JournalLib"]
        self.on_labels(row, lambda c, t: self.translate("post_upper", c, strip_leading(t)), ["EcritureLib"])
        out["label_trim"] = dict(row)
        self.on_labels(row, lambda c, t: " ET " if t in ("&", " & ") else t, TEXTS)
        self.on_labels(row, lambda c, t: re.sub(r"[^A-Za-z0-9\s-]", "", strip_digits(t.translate(str.maketrans("ÉÔÀÈÛ", "EOAEU")), " ")))
        if (row["EcritureLib"] or "").startswith(("MB", "MK")):
            row["EcritureLib"] = "FACTURE COUPA"
        self.on_labels(row, lambda c, t: self.translate("post_filter", c, t))
        if (row["EcritureLib"] or "").startswith("AF"):
            row["EcritureLib"] = join("DEPRECIATION DE", row["CompteLib"])
        self.on_labels(row, lambda c, t: t.lstrip())
        if (row["JournalLib"] or "").isnumeric():
            row["JournalLib"] = row["JournalCode"]
        row["JournalLib"] = self.journal(row["JournalLib"])
        if (row["EcritureLib"] or "").isnumeric():
            row["EcritureLib"] = row["JournalLib"]
        if row["PieceRef"] is None:
            row["PieceRef"] = row["JournalLib"]
        out["label_sanitise"] = dict(row)
        self.on_labels(row, lambda c, t: t.upper())
        out["audit_file_full"] = row
        return out
