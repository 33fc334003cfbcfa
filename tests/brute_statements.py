"""Plain-Python restatements of the statement analyses, row by row and without
regard for speed, to compare the Spark jobs with."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MONTHS = {name: k for k, name in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split(), 1)}
UNREADABLE = object()
BANK, CARD = ["Date", "Description", "Withdrawals", "Deposits", "Balance"], ["Date", "Category", "Merchant", "Amount"]


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def date(text):
    found = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", (text or "").strip())
    try:
        return dt.date(int(found[3]), MONTHS[found[1].lower()], int(found[2])) if found else None
    except (KeyError, ValueError):
        return None


def money(text):
    """The value, None for a missing one, or UNREADABLE."""
    text = (text or "").strip()
    if text.lower() in ("", "nan"):
        return None
    digits = text.replace("−", "-").replace(",", "").replace("$", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", digits):
        return UNREADABLE
    return Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)


def typed(lines, columns):
    """Rows whose date and money all read."""
    kept = []
    for line in lines:
        values = {c: money(line[c]) for c in columns if c in ("Withdrawals", "Deposits", "Balance", "Amount")}
        if date(line["Date"]) and UNREADABLE not in values.values():
            texts = {c: line[c] or None for c in columns if c not in values and c != "Date"}
            kept.append({**line, **texts, **values, "Date": date(line["Date"])})
    return kept


def ruled(bank, accounts):
    """Typed bank rows after the rules of their accounts."""
    rules = {account["account_id"]: account for account in accounts}
    for line in bank:
        rule = rules.get(line["account_id"], {})
        if rule.get("withdrawal_sign") == "negative" and line["Withdrawals"] is not None:
            line["Withdrawals"] = abs(line["Withdrawals"])
        if rule.get("fill_blank_amounts"):
            line.update({c: Decimal("0.00") for c in BANK[2:] if line[c] is None})
    return bank


def unpivoted(line):
    return [(kind, line[c]) for kind, c in (("withdraw", "Withdrawals"), ("deposits", "Deposits")) if line[c]]


def processed(kind, amount):
    if kind == "withdraw":
        return -abs(amount)
    return abs(amount) if kind == "deposits" else -amount if amount and amount > 0 else Decimal(0)


def ledger(bank, card, accounts):
    """Transactions ``owner, date, description, amount, kind`` of the holders' ledgers."""
    distinct = {(r["owner_id"], *(r[c] for c in BANK)) for r in ruled(typed(bank, BANK), accounts)}
    found = [(owner, day, text, amount, kind) for owner, day, text, *values in distinct
             for kind, amount in unpivoted(dict(zip(BANK[2:], values)))]
    return found + [(r["owner_id"], r["Date"], r["Merchant"], r["Amount"], "credit") for r in typed(card, CARD)]


def month(day):
    return day.year * 12 + day.month - 1


def year_month(number):
    return number // 12, number % 12 + 1


def first_day(number):
    return dt.date(*year_month(number), 1)


def report(bank, card, accounts):
    """(owner, month) to income and spending, for every month of the holder's ledger."""
    found, totals = ledger(bank, card, accounts), {}
    for owner in {row[0] for row in found}:
        months = [month(row[1]) for row in found if row[0] == owner]
        totals |= {(owner, m): [Decimal(0), Decimal(0)] for m in range(min(months), max(months) + 1)}
    for owner, day, _, amount, kind in found:
        value = processed(kind, amount)
        totals[owner, month(day)][value < 0] += value
    return totals


def placed(lines):
    """Each file's lines, once each, in order of time."""
    files = defaultdict(dict)
    for line in lines:
        files[line["file_id"]][line["line_no"]] = line
    for own in files.values():
        order = [own[k] for k in sorted(own)]
        days = [date(line["Date"]) for line in order if date(line["Date"])]
        yield order[::-1] if days and days[0] > days[-1] else order


def readable(text):
    value = money(text)
    return None if value is UNREADABLE else value


def daily_balances(bank):
    closing = defaultdict(dict)
    for order in placed(bank):
        for at, line in enumerate(order):
            if date(line["Date"]) and readable(line["Balance"]) is not None:
                days, day = closing[line["account_id"]], date(line["Date"])
                days[day] = max(days.get(day, ((),)), ((line["exported_at"], line["file_id"], at), readable(line["Balance"])))
    for account, days in closing.items():
        day, balance = min(days), None
        while day <= max(days):
            balance = days[day][1] if day in days else balance
            yield account, day, balance, day not in days
            day += dt.timedelta(1)


def check_balances(bank, accounts):
    negative = {a["account_id"] for a in accounts if a["withdrawal_sign"] == "negative"}
    for order in placed(bank):
        expected = None
        for line in order:
            out, into, printed = money(line["Withdrawals"]), money(line["Deposits"]), readable(line["Balance"])
            if expected is not None:
                unread = UNREADABLE in (out, into, expected)
                out = abs(out) if not unread and out and line["account_id"] in negative else out
                expected = UNREADABLE if unread else expected + (into or 0) - (out or 0)
            known = None if expected is UNREADABLE else expected
            difference = None if printed is None or known is None else printed - known
            status = "no_balance" if printed is None else "unchecked" if known is None else "break" if difference else "ok"
            yield line["file_id"], line["line_no"], line["account_id"], printed, known, difference, status
            expected = expected if printed is None else printed


def transfer_pairs(bank, card, accounts):
    def once(lines, keys):
        kept = {}
        for line in sorted(lines, key=lambda r: (r["file_id"], r["line_no"])):
            kept.setdefault(tuple(line[k] for k in keys), line)
        return sorted(kept.values(), key=lambda r: (r["Date"], r["file_id"], r["line_no"]))

    free = [p for p in once(typed(card, CARD), ["account_id", *CARD]) if p["Amount"] and p["Amount"] < 0]
    for line in once(ruled(typed(bank, BANK), accounts), ["owner_id", *BANK]):
        for payment in free if line["Withdrawals"] and line["Withdrawals"] > 0 else ():
            if (payment["owner_id"], -payment["Amount"]) == (line["owner_id"], line["Withdrawals"]) and abs((payment["Date"] - line["Date"]).days) <= 5:
                free.remove(payment)
                yield (line["owner_id"], *(r[k] for r in (line, payment) for k in ("file_id", "line_no", "account_id", "Date")), line["Withdrawals"])
                break


def recurring_payments(bank, card, accounts):
    months = defaultdict(set)
    for owner, day, text, amount, kind in ledger(bank, card, accounts):
        payee = " ".join((text or "").lower().split())
        if payee and text != "No Transaction" and amount is not None and processed(kind, amount) < 0:
            months[owner, payee, abs(amount)].add(month(day))
    for key, own in months.items():
        for start in own:
            length = next(k for k in range(1, len(own) + 2) if start + k not in own)
            if start - 1 not in own and length >= 3:
                yield *key, first_day(start), first_day(start + length - 1), length


def budget_variance(exports, budgets):
    spent, months, categories = Counter(), set(), defaultdict(set)
    for row in exports:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", row["Date"] or ""):
            at = (row["owner_id"], month(dt.date.fromisoformat(row["Date"])))
            months.add(at)
            value = processed(row["Type"], Decimal(row["Amount"])) if row["Type"] in ("withdraw", "deposits", "credit") else 0
            if value < 0:
                spent[*at, row["Category"].strip().lower()] -= value
    for entry in budgets:
        categories[entry["owner_id"]].add(entry["Category"].strip().lower())
    for owner, at in months:
        for category in categories[owner] | {key[2] for key in spent if key[:2] == (owner, at)}:
            entries = [e for e in budgets if (e["owner_id"], e["Category"].strip().lower()) == (owner, category) and e["effective_from"]
                       and e["effective_from"] <= first_day(at)]
            last = max(entries, key=lambda e: (e["effective_from"], e["budget_id"]), default={"monthly_amount": None})["monthly_amount"]
            budget, total = None if last is None else Decimal(last), spent[owner, at, category]
            if budget is not None or total:
                yield (owner, *year_month(at), category, budget, Decimal(total), *((None, None) if budget is None else (budget - total, total > budget)))


def missing_months(lines):
    files, covered = defaultdict(set), defaultdict(set)
    for line in lines:
        if date(line["Date"]):
            files[line["account_id"], line["file_id"]].add((line["line_no"], month(date(line["Date"]))))
    for (account, _), own in files.items():
        counts = Counter(at for _, at in own)
        whole = [at for at, n in counts.items() if 5 * n >= len(own) or n == max(counts.values())]
        covered[account] |= set(range(min(whole), max(whole) + 1))
    return [(account, *year_month(at)) for account, own in covered.items() for at in range(min(own), max(own)) if at not in own]


def merged(bank, card):
    """Transactions ``account, owner, date, text, amount, kind, category`` with their number."""
    shown = defaultdict(set)
    for r in typed(bank, BANK):
        for kind, amount in unpivoted(r):
            shown[r["account_id"], r["owner_id"], r["Date"], r["Description"], amount, kind, None].add((r["file_id"], r["line_no"]))
    for r in typed(card, CARD):
        shown[r["account_id"], r["owner_id"], r["Date"], r["Merchant"], r["Amount"], "credit", r["Category"]].add((r["file_id"], r["line_no"]))
    return Counter({row: max(Counter(file for file, _ in lines).values()) for row, lines in shown.items()})


def card_debt(transactions):
    cards = defaultdict(list)
    for account, _, day, _, amount, kind, _ in transactions.elements():
        if kind == "credit":
            cards[account].append((day, amount or Decimal(0)))
    for account, lines in cards.items():
        for at in range(month(min(lines)[0]), month(max(lines)[0]) + 1):
            until = sorted(line for line in lines if month(line[0]) <= at)
            credit, oldest = -sum(amount for _, amount in until if amount < 0), None
            for day, amount in until:
                if amount > 0:
                    credit -= amount
                    oldest = day if credit < 0 and oldest is None else oldest
            yield account, *year_month(at), sum(amount for _, amount in until), oldest


def reduced(text):
    return " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))


def merchant_spending(transactions):
    bought = [row for row in transactions.elements() if row[5] == "withdraw" or (row[5] == "credit" and row[4] and row[4] > 0)]
    names = {name for name, n in Counter(reduced(row[3]) for row in bought if row[5] == "credit").items() if name and n >= 10}
    totals = defaultdict(list)
    for _, owner, day, text, amount, _, _ in bought:
        words = reduced(text).split()
        parts = (" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1))
        totals[owner, next((part for part in parts if part in names), reduced(text))].append((day, abs(amount)))
    return [(*key, len(own), sum(amount for _, amount in own), min(own)[0], max(own)[0]) for key, own in totals.items()]


def report_revisions(bank, card, accounts):
    arrived = sorted({month(line["exported_at"]) + 1 for line in bank + card})
    before, counts = {}, Counter()
    for run in arrived:
        now = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for owner, day, _, amount, kind in ledger(*([dict(r) for r in lines if month(r["exported_at"]) < run] for lines in (bank, card)), accounts):
            value = processed(kind, amount)
            now[owner, month(day)][value < 0] += value
        for key, (income, spending) in now.items():
            if before.get(key) != [income, spending]:
                yield first_day(run), key[0], *year_month(key[1]), counts[key], income, spending, income + spending
                counts[key] += 1
        before = dict(now)


def seasonal_patterns(totals):
    trends = {}
    for owner, at in totals:
        for k, measure in enumerate(("income", "spending")):
            around = [abs(totals[owner, m][k]) if (owner, m) in totals else None for m in range(at - 6, at + 7)]
            trends[owner, at, measure] = abs(totals[owner, at][k]), None if None in around else float(sum(around[1:-1]) + (around[0] + around[-1]) / 2) / 12
    for (owner, at, measure), (amount, trend) in trends.items():
        ratios = [float(a) / t for (o, m, name), (a, t) in trends.items() if (o, m % 12, name) == (owner, at % 12, measure) and t]
        yield owner, *year_month(at), measure, amount, trend, sum(ratios) / len(ratios) if ratios else None
