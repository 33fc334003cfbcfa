"""DuckDB twins of the jobs, used by the tests as an independent statement of
what each job returns.

Each constant is one SQL query over the landed tables registered as views
under their own names (``bank_rows``, ``card_rows``, ``accounts``,
``ledger_exports``).  The SQL restates the rules directly - a left join from
the calendar, ``DISTINCT`` for deduplication, ``UNION ALL`` for the unpivot -
instead of mirroring the Spark plans, so that agreement means something.
Parsing is restated with RE2 patterns; RE2's ``\\s`` is ASCII only, so the
Unicode white-space class is spelled out.
"""

from __future__ import annotations

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(t: str) -> str:
    """Statement date from trimmed text ``t``."""
    return (f"CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') "
            f"AND instr('{_MONTHS}', upper(substr({t}, 1, 3))) % 3 = 1 "
            f"THEN CAST(try_strptime(regexp_extract({t}, '([0-9]{{4}})$', 1) || '-' || "
            f"CAST((instr('{_MONTHS}', upper(substr({t}, 1, 3))) + 2) // 3 AS VARCHAR) || '-' || "
            f"regexp_extract({t}, ' ([0-9]{{1,2}}),', 1), '%Y-%m-%d') AS DATE) END")


def _missing_money(raw: str, t: str) -> str:
    return f"({raw} IS NULL OR {t} = '' OR lower({t}) = 'nan')"


def _money(raw: str, t: str) -> str:
    digits = f"translate({t}, '−,$', '-')"
    return (f"CASE WHEN NOT {_missing_money(raw, t)} AND regexp_full_match({digits}, '{_NUMBER}') "
            f"THEN TRY_CAST({digits} AS DECIMAL(18,2)) END")


# Raw bank rows with trimmed text, parsed values and error flags.
_BANK_PARSED = f"""
bank_trim AS (
  SELECT *, {_trim('Date')} AS tD, {_trim('Withdrawals')} AS tW,
         {_trim('Deposits')} AS tP, {_trim('Balance')} AS tB
  FROM bank_rows),
bank_parsed AS (
  SELECT *, {_date('tD')} AS pDate,
         {_money('Withdrawals', 'tW')} AS pW, {_money('Deposits', 'tP')} AS pP,
         {_money('Balance', 'tB')} AS pB,
         (Date IS NULL OR tD = '') AS date_missing
  FROM bank_trim),
bank_flags AS (
  SELECT *, (NOT date_missing AND pDate IS NULL) AS date_bad,
         (NOT {_missing_money('Withdrawals', 'tW')} AND pW IS NULL) AS w_bad,
         (NOT {_missing_money('Deposits', 'tP')} AND pP IS NULL) AS p_bad,
         (NOT {_missing_money('Balance', 'tB')} AND pB IS NULL) AS b_bad
  FROM bank_parsed),
bank_typed AS (
  SELECT file_id, line_no, account_id, owner_id, pDate AS Date, NULLIF(Description, '') AS Description,
         pW AS Withdrawals, pP AS Deposits, pB AS Balance
  FROM bank_flags WHERE pDate IS NOT NULL AND NOT w_bad AND NOT p_bad AND NOT b_bad)"""

_CARD_PARSED = f"""
card_trim AS (
  SELECT *, {_trim('Date')} AS tD, {_trim('Amount')} AS tA FROM card_rows),
card_parsed AS (
  SELECT *, {_date('tD')} AS pDate, {_money('Amount', 'tA')} AS pA,
         (Date IS NULL OR tD = '') AS date_missing
  FROM card_trim),
card_flags AS (
  SELECT *, (NOT date_missing AND pDate IS NULL) AS date_bad,
         (NOT {_missing_money('Amount', 'tA')} AND pA IS NULL) AS a_bad
  FROM card_parsed),
card_typed AS (
  SELECT file_id, line_no, account_id, owner_id, pDate AS Date, NULLIF(Category, '') AS Category,
         NULLIF(Merchant, '') AS Merchant, pA AS Amount
  FROM card_flags WHERE pDate IS NOT NULL AND NOT a_bad)"""


def _ledger_ctes(keys: list[str], signed: bool = False) -> str:
    """CTEs up to ``ledger``: the daily ledger per ``keys``.  ``signed``
    selects the second variant (negation, no zero filling, no dedupe)."""
    k = "".join(f"{c}, " for c in keys)
    bk = "".join(f"b.{c}, " for c in keys)
    sk = "".join(f"s.{c}, " for c in keys)
    on = " AND ".join([f"s.{c} = t.{c}" for c in keys] + ["s.Date = t.Date"])
    group = f"GROUP BY {', '.join(keys)}" if keys else ""
    if signed:
        ruled = f"""
bank_ruled AS (
  SELECT {bk}b.Date, b.Description,
         CASE WHEN a.withdrawal_sign = 'negative' THEN -b.Withdrawals ELSE b.Withdrawals END AS Withdrawals,
         b.Deposits
  FROM bank_typed b LEFT JOIN accounts a ON a.account_id = b.account_id),
bank_kept AS (SELECT * FROM bank_ruled)"""
    else:
        ruled = f"""
bank_ruled AS (
  SELECT {bk}b.Date, b.Description,
         CASE WHEN a.withdrawal_sign = 'negative' THEN abs(b.Withdrawals) ELSE b.Withdrawals END AS W0,
         b.Deposits AS P0, b.Balance AS B0, coalesce(a.fill_blank_amounts, false) AS fill
  FROM bank_typed b LEFT JOIN accounts a ON a.account_id = b.account_id),
bank_kept AS (
  SELECT DISTINCT {k}Date, Description,
         CASE WHEN fill THEN coalesce(W0, 0) ELSE W0 END AS Withdrawals,
         CASE WHEN fill THEN coalesce(P0, 0) ELSE P0 END AS Deposits,
         CASE WHEN fill THEN coalesce(B0, 0) ELSE B0 END AS Balance
  FROM bank_ruled)"""
    return f"""{_BANK_PARSED},{_CARD_PARSED},{ruled},
tx AS (
  SELECT {k}Date, Description, Amount, Type, coalesce(Category, 'Debit_Card') AS Category FROM (
    SELECT {k}Date, Description, Withdrawals AS Amount, 'withdraw' AS Type, NULL::VARCHAR AS Category
      FROM bank_kept WHERE Withdrawals <> 0
    UNION ALL
    SELECT {k}Date, Description, Deposits AS Amount, 'deposits' AS Type, NULL::VARCHAR AS Category
      FROM bank_kept WHERE Deposits <> 0
    UNION ALL
    SELECT {k}Date, Merchant AS Description, Amount, 'credit' AS Type, Category FROM card_typed)),
bounds AS (SELECT {k}min(Date) AS lo, max(Date) AS hi FROM tx {group}),
spine AS (
  SELECT {k}CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM bounds WHERE lo <= hi),
ledger AS (
  SELECT {sk}s.Date, coalesce(t.Description, 'No Transaction') AS Description,
         CAST(coalesce(t.Amount, 0) AS DECIMAL(18,2)) AS Amount, coalesce(t.Type, 'None') AS Type,
         coalesce(t.Category, 'None') AS Category, t.Date IS NULL AS is_gap,
         CAST(year(s.Date) AS INTEGER) AS Year, CAST(month(s.Date) AS INTEGER) AS Month
  FROM spine s LEFT JOIN tx t ON {on})"""


def _signed(deposits: str) -> str:
    dep = "abs(Amount)" if deposits == "abs" else "Amount"
    return (f"CAST(CASE WHEN Type = 'withdraw' THEN -abs(Amount) WHEN Type = 'deposits' THEN {dep} "
            f"WHEN Type = 'credit' AND Amount > 0 THEN -Amount ELSE 0 END AS DECIMAL(18,2))")


def _report(source: str, keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    return f"""
SELECT {k}Year, Month, count(*) AS Transaction_Count,
       CAST(coalesce(sum(CASE WHEN Processed_Amount > 0 THEN Processed_Amount ELSE 0 END), 0) AS DECIMAL(28,2)) AS Total_Income,
       CAST(coalesce(sum(CASE WHEN Processed_Amount < 0 THEN Processed_Amount ELSE 0 END), 0) AS DECIMAL(28,2)) AS Total_Spending,
       CAST(coalesce(sum(Processed_Amount), 0) AS DECIMAL(28,2)) AS Net_Cash_Flow
FROM {source} GROUP BY {k}Year, Month"""


_LEDGER_COLS = "Date, Description, Amount, Type, Category, Year, Month, is_gap"

OWNER_LEDGERS_SQL = f"WITH {_ledger_ctes(['owner_id'])}\nSELECT owner_id, {_LEDGER_COLS} FROM ledger"

COMBINED_LEDGER_SQL = f"WITH {_ledger_ctes([])}\nSELECT {_LEDGER_COLS} FROM ledger"

SIGNED_LEDGER_SQL = f"""WITH {_ledger_ctes(['owner_id'], signed=True)}
SELECT owner_id, Date, Description, Amount, Type, Category, is_gap, {_signed('keep')} AS Processed_Amount
FROM ledger"""

CASH_FLOW_REPORT_SQL = f"""WITH {_ledger_ctes(['owner_id'])},
signed AS (SELECT *, {_signed('abs')} AS Processed_Amount FROM ledger)
{_report('signed', ['owner_id'])}"""

CASH_FLOW_WITHOUT_GAPS_SQL = f"""WITH {_ledger_ctes(['owner_id'])},
signed AS (SELECT *, {_signed('abs')} AS Processed_Amount FROM ledger WHERE NOT is_gap)
{_report('signed', ['owner_id'])}"""

CASH_FLOW_COMBINED_SQL = f"""WITH {_ledger_ctes([])},
signed AS (SELECT *, {_signed('abs')} AS Processed_Amount FROM ledger)
{_report('signed', [])}"""

SIGNED_CASH_FLOW_SQL = f"""WITH {_ledger_ctes(['owner_id'], signed=True)},
signed AS (SELECT *, {_signed('keep')} AS Processed_Amount FROM ledger)
{_report('signed', ['owner_id'])}"""

LEDGER_GAP_DAYS_SQL = f"""WITH {_ledger_ctes(['owner_id'])}
SELECT owner_id, min(Date) AS first_date, max(Date) AS last_date,
       CAST(datediff('day', min(Date), max(Date)) + 1 AS BIGINT) AS days,
       count(*) FILTER (WHERE is_gap) AS gap_days, count(*) FILTER (WHERE NOT is_gap) AS transaction_rows
FROM ledger GROUP BY owner_id"""

LEDGER_PARTITION_COUNTS_SQL = f"""WITH {_ledger_ctes(['owner_id'])}
SELECT Year, Month, count(*) AS rows FROM ledger GROUP BY Year, Month"""

SORTED_LEDGER_SQL = f"""WITH {_ledger_ctes(['owner_id'])}
SELECT row_number() OVER (ORDER BY owner_id, Date, Type, Description, Amount, Category) AS pos,
       owner_id, {_LEDGER_COLS}
FROM ledger"""

LEDGER_HEAD_SQL = f"""WITH {_ledger_ctes([])}
SELECT row_number() OVER (ORDER BY Date, Type, Description, Amount, Category) AS pos, {_LEDGER_COLS}
FROM ledger ORDER BY Date, Type, Description, Amount, Category LIMIT 5"""

# Steps of the ledger over the raw path (no account rules, no deduplication).
_RAW_TX = f"""{_BANK_PARSED},{_CARD_PARSED},
unpivoted AS (
  SELECT file_id, line_no, account_id, owner_id, Date, Description, Withdrawals AS Amount,
         'withdraw' AS Type, NULL::VARCHAR AS Category FROM bank_typed WHERE Withdrawals <> 0
  UNION ALL
  SELECT file_id, line_no, account_id, owner_id, Date, Description, Deposits AS Amount,
         'deposits' AS Type, NULL::VARCHAR AS Category FROM bank_typed WHERE Deposits <> 0),
conformed AS (
  SELECT file_id, line_no, account_id, owner_id, Date, Merchant AS Description, Amount,
         'credit' AS Type, Category FROM card_typed),
union_tx AS (SELECT * FROM unpivoted UNION ALL SELECT * FROM conformed),
defaulted AS (
  SELECT file_id, line_no, account_id, owner_id, Date, Description, Amount, Type,
         coalesce(Category, 'Debit_Card') AS Category FROM union_tx),
bounds AS (SELECT owner_id, min(Date) AS min_date, max(Date) AS max_date FROM union_tx GROUP BY owner_id),
spine AS (
  SELECT owner_id, CAST(unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS DATE) AS Date
  FROM bounds WHERE min_date <= max_date),
gaps AS (
  SELECT s.owner_id, s.Date, t.Description, t.Amount, t.Type, t.Category, t.Date IS NULL AS is_gap
  FROM spine s LEFT JOIN defaulted t ON s.owner_id = t.owner_id AND s.Date = t.Date),
defaults AS (
  SELECT owner_id, Date, coalesce(Description, 'No Transaction') AS Description,
         CAST(coalesce(Amount, 0) AS DECIMAL(18,2)) AS Amount, coalesce(Type, 'None') AS Type,
         coalesce(Category, 'None') AS Category, is_gap FROM gaps)"""

UNPIVOT_BANK_ROWS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM unpivoted"
CONFORM_CARD_ROWS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM conformed"
UNION_TRANSACTIONS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM union_tx"
DEFAULT_CATEGORY_SQL = f"WITH {_RAW_TX}\nSELECT * FROM defaulted"
DATE_BOUNDS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM bounds"
DATE_SPINE_SQL = f"WITH {_RAW_TX}\nSELECT * FROM spine"
FILL_DATE_GAPS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM gaps"
FILL_LEDGER_DEFAULTS_SQL = f"WITH {_RAW_TX}\nSELECT * FROM defaults"
ADD_YEAR_MONTH_SQL = f"""WITH {_RAW_TX}
SELECT *, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month FROM defaults"""
DISTINCT_TYPES_SQL = f"WITH {_RAW_TX}\nSELECT DISTINCT Type FROM union_tx"

# Typing, validation and account rules.
NORMALIZE_BANK_SQL = f"WITH {_BANK_PARSED}\nSELECT * FROM bank_typed"
NORMALIZE_CARD_SQL = f"WITH {_CARD_PARSED}\nSELECT * FROM card_typed"

DROP_EMPTY_AMOUNTS_SQL = f"""WITH {_BANK_PARSED}
SELECT * FROM bank_typed WHERE Withdrawals <> 0 OR Deposits <> 0"""

_BANK_RULES = f"""{_BANK_PARSED},
signed_fix AS (
  SELECT b.file_id, b.line_no, b.account_id, b.owner_id, b.Date, b.Description,
         CASE WHEN a.withdrawal_sign = 'negative' THEN abs(b.Withdrawals) ELSE b.Withdrawals END AS Withdrawals,
         b.Deposits, b.Balance, coalesce(a.fill_blank_amounts, false) AS fill
  FROM bank_typed b LEFT JOIN accounts a ON a.account_id = b.account_id),
zero_filled AS (
  SELECT file_id, line_no, account_id, owner_id, Date, Description,
         CASE WHEN fill THEN coalesce(Withdrawals, 0) ELSE Withdrawals END AS Withdrawals,
         CASE WHEN fill THEN coalesce(Deposits, 0) ELSE Deposits END AS Deposits,
         CASE WHEN fill THEN coalesce(Balance, 0) ELSE Balance END AS Balance
  FROM signed_fix)"""

FIX_WITHDRAWAL_SIGN_SQL = f"""WITH {_BANK_RULES}
SELECT file_id, line_no, account_id, owner_id, Date, Description, Withdrawals, Deposits, Balance FROM signed_fix"""
ZERO_FILL_AMOUNTS_SQL = f"WITH {_BANK_RULES}\nSELECT * FROM zero_filled"
DEDUPE_STATEMENTS_SQL = f"""WITH {_BANK_RULES}
SELECT DISTINCT owner_id, Date, Description, Withdrawals, Deposits, Balance FROM zero_filled"""
DEDUPE_AUDIT_SQL = f"""WITH {_BANK_RULES},
ins AS (SELECT owner_id, count(*) AS rows_in FROM zero_filled GROUP BY owner_id),
outs AS (SELECT owner_id, count(*) AS rows_out FROM (
  SELECT DISTINCT owner_id, Date, Description, Withdrawals, Deposits, Balance FROM zero_filled) GROUP BY owner_id)
SELECT ins.owner_id, rows_in, rows_out, rows_in - rows_out AS removed FROM ins JOIN outs USING (owner_id)"""

VALIDATE_STATEMENTS_SQL = f"""WITH {_BANK_PARSED},{_CARD_PARSED},
cells AS (
  SELECT 'bank' AS source, file_id, line_no, account_id, 'Date' AS column_name,
         CASE WHEN date_missing THEN 'missing_date' WHEN date_bad THEN 'unreadable_date' END AS reason,
         Date AS value FROM bank_flags
  UNION ALL SELECT 'bank', file_id, line_no, account_id, 'Withdrawals',
         CASE WHEN w_bad THEN 'unreadable_money' END, Withdrawals FROM bank_flags
  UNION ALL SELECT 'bank', file_id, line_no, account_id, 'Deposits',
         CASE WHEN p_bad THEN 'unreadable_money' END, Deposits FROM bank_flags
  UNION ALL SELECT 'bank', file_id, line_no, account_id, 'Balance',
         CASE WHEN b_bad THEN 'unreadable_money' END, Balance FROM bank_flags
  UNION ALL SELECT 'card', file_id, line_no, account_id, 'Date',
         CASE WHEN date_missing THEN 'missing_date' WHEN date_bad THEN 'unreadable_date' END, Date FROM card_flags
  UNION ALL SELECT 'card', file_id, line_no, account_id, 'Amount',
         CASE WHEN a_bad THEN 'unreadable_money' END, Amount FROM card_flags)
SELECT * FROM cells WHERE reason IS NOT NULL"""

NORMALIZE_DATES_SQL = f"""WITH {_BANK_PARSED}
SELECT file_id, line_no, account_id, Date AS Date_text, pDate AS Date, date_bad AS date_error FROM bank_flags"""

_MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST", "SEPTEMBER",
                "OCTOBER", "NOVEMBER", "DECEMBER"]
_NAME_LIST = ", ".join(f"'{m}'" for m in _MONTH_NAMES)

NORMALIZE_MIXED_DATES_SQL = f"""WITH t AS (SELECT file_id, line_no, Date AS Date_text, {_trim('Date')} AS tD FROM bank_rows)
SELECT file_id, line_no, Date_text, coalesce(
  {_date('tD')},
  CASE WHEN regexp_full_match(tD, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(tD, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(tD, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
        AND list_position([{_NAME_LIST}], upper(regexp_extract(tD, '^([A-Za-z]+)', 1))) > 0
       THEN CAST(try_strptime(regexp_extract(tD, '([0-9]{{4}})$', 1) || '-' ||
            CAST(list_position([{_NAME_LIST}], upper(regexp_extract(tD, '^([A-Za-z]+)', 1))) AS VARCHAR) || '-' ||
            regexp_extract(tD, ' ([0-9]{{1,2}}),', 1), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(tD, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(split_part(tD, '/', 3) || '-' || split_part(tD, '/', 1) || '-' || split_part(tD, '/', 2),
            '%Y-%m-%d') AS DATE) END) AS Date
FROM t"""

NORMALIZE_MONEY_SQL = f"""WITH {_BANK_PARSED}
SELECT file_id, line_no, account_id, pW AS Withdrawals, pP AS Deposits, pB AS Balance,
       (w_bad OR p_bad OR b_bad) AS money_error FROM bank_flags"""

NORMALIZE_MONEY_OR_ZERO_SQL = f"""WITH {_BANK_PARSED}
SELECT file_id, line_no, CAST(coalesce(pW, 0) AS DECIMAL(18,2)) AS Withdrawals,
       CAST(coalesce(pP, 0) AS DECIMAL(18,2)) AS Deposits, CAST(coalesce(pB, 0) AS DECIMAL(18,2)) AS Balance
FROM bank_flags"""

CLEAN_DESCRIPTIONS_SQL = f"""SELECT file_id, line_no,
  {_trim("CASE WHEN strpos(Description, 'View more') > 0 THEN split_part(Description, 'View more', -1) ELSE Description END")} AS Description
FROM bank_rows"""

READ_STATEMENTS_SQL = """SELECT file_id, line_no, account_id, owner_id, NULLIF(Date, '') AS Date,
  NULLIF(Description, '') AS Description, NULLIF(Withdrawals, '') AS Withdrawals,
  NULLIF(Deposits, '') AS Deposits, NULLIF(Balance, '') AS Balance
FROM bank_rows"""

ACCOUNT_KEYS_SQL = """SELECT account_id, account_name, regexp_replace(account_name, '[^a-zA-Z0-9]', '_', 'g') AS key_all,
  replace(account_name, ' ', '_') AS key_spaces FROM accounts"""

ACCOUNT_KEY_COLLISIONS_SQL = """WITH k AS (
  SELECT owner_id, regexp_replace(account_name, '[^a-zA-Z0-9]', '_', 'g') AS account_key, account_name FROM accounts)
SELECT owner_id, account_key, list_sort(list_distinct(list(account_name))) AS names, count(*) AS accounts
FROM k GROUP BY owner_id, account_key HAVING count(DISTINCT account_name) >= 2"""

WRITE_STATEMENTS_SQL = """WITH r AS (
  SELECT account_id FROM bank_rows UNION ALL SELECT account_id FROM card_rows)
SELECT a.kind, regexp_replace(a.account_name, '[^a-zA-Z0-9]', '_', 'g') AS account_key, r.account_id,
       a.account_name, count(*) AS rows
FROM r JOIN accounts a USING (account_id) GROUP BY ALL"""

# Stored ledgers.
_STORED = """stored AS (
  SELECT owner_id, CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS Date, Description,
         TRY_CAST(Amount AS DECIMAL(18,2)) AS Amount, Type, Category, Year, Month
  FROM ledger_exports WHERE Date <> 'Date')"""

READ_STORED_LEDGER_SQL = f"WITH {_STORED}\nSELECT * FROM stored"
SIGN_AMOUNTS_SQL = f"WITH {_STORED}\nSELECT *, {_signed('abs')} AS Processed_Amount FROM stored"
STORED_CASH_FLOW_SQL = f"""WITH {_STORED},
signed AS (SELECT *, {_signed('abs')} AS Processed_Amount FROM stored)
{_report('signed', ['owner_id'])}"""

# Spending analyses over stored ledgers.
_SIGNED_STORED = f"""{_STORED},
signed AS (SELECT *, {_signed('abs')} AS Processed_Amount FROM stored)"""

CATEGORY_SPENDING_SQL = f"""WITH {_SIGNED_STORED},
c AS (
  SELECT owner_id, Year, Month, Category, count(*) AS Transaction_Count,
         CAST(sum(Processed_Amount) AS DECIMAL(28,2)) AS Total_Spending
  FROM signed WHERE Processed_Amount < 0 GROUP BY owner_id, Year, Month, Category),
m AS (
  SELECT owner_id, Year, Month, sum(Processed_Amount) AS month_spending
  FROM signed WHERE Processed_Amount < 0 GROUP BY owner_id, Year, Month)
SELECT c.*, CAST(c.Total_Spending AS DOUBLE) / CAST(m.month_spending AS DOUBLE) AS Spending_Share
FROM c JOIN m ON c.owner_id = m.owner_id AND c.Year IS NOT DISTINCT FROM m.Year
              AND c.Month IS NOT DISTINCT FROM m.Month"""

CATEGORY_RANK_SQL = f"""WITH {_SIGNED_STORED},
c AS (
  SELECT owner_id, Category, count(*) AS Transaction_Count,
         CAST(sum(Processed_Amount) AS DECIMAL(28,2)) AS Total_Spending
  FROM signed WHERE Processed_Amount < 0 GROUP BY owner_id, Category)
SELECT c.*, (SELECT count(*) FROM c AS o WHERE o.owner_id = c.owner_id
             AND (o.Total_Spending < c.Total_Spending
                  OR (o.Total_Spending = c.Total_Spending AND c.Category IS NULL AND o.Category IS NOT NULL)
                  OR (o.Total_Spending = c.Total_Spending AND o.Category < c.Category))) + 1 AS Spending_Rank
FROM c"""

_REAL_STORED = f"""{_STORED},
real AS (SELECT *, abs(Amount) AS size FROM stored
         WHERE Type IN ('withdraw', 'deposits', 'credit') AND Amount IS NOT NULL)"""

TYPE_STATS_SQL = f"""WITH {_REAL_STORED}
SELECT owner_id, Type, count(*) AS Transaction_Count, CAST(sum(size) AS DECIMAL(28,2)) AS Total_Amount,
       CAST(sum(size) AS DOUBLE) / count(*) AS Average_Amount, stddev_samp(CAST(size AS DOUBLE)) AS Stddev_Amount,
       max(size) AS Max_Amount
FROM real GROUP BY owner_id, Type"""

LARGE_TRANSACTIONS_SQL = f"""WITH {_REAL_STORED},
stats AS (
  SELECT owner_id, Type, CAST(sum(size) AS DOUBLE) / count(*) AS Average_Amount,
         stddev_samp(CAST(size AS DOUBLE)) AS Stddev_Amount
  FROM real GROUP BY owner_id, Type)
SELECT r.owner_id, r.Date, r.Description, r.Amount, r.Type, r.Category, s.Average_Amount, s.Stddev_Amount,
       (CAST(r.size AS DOUBLE) - s.Average_Amount) / s.Stddev_Amount AS Z_Score
FROM real r JOIN stats s ON r.owner_id = s.owner_id AND r.Type = s.Type
WHERE s.Stddev_Amount > 0 AND CAST(r.size AS DOUBLE) > s.Average_Amount + 3.0 * s.Stddev_Amount"""

SPENDING_MIX_SQL = f"""WITH {_SIGNED_STORED},
m AS (
  SELECT owner_id, Year, Month,
         CAST(coalesce(sum(CASE WHEN Processed_Amount > 0 THEN Processed_Amount ELSE 0 END), 0) AS DECIMAL(28,2)) AS Total_Income,
         CAST(coalesce(sum(CASE WHEN Processed_Amount < 0 THEN Processed_Amount ELSE 0 END), 0) AS DECIMAL(28,2)) AS Total_Spending,
         CAST(coalesce(sum(CASE WHEN Processed_Amount < 0 AND Type = 'credit' THEN Processed_Amount ELSE 0 END), 0)
              AS DECIMAL(28,2)) AS Card_Spending,
         CAST(coalesce(sum(Processed_Amount), 0) AS DECIMAL(28,2)) AS Net_Cash_Flow
  FROM signed GROUP BY owner_id, Year, Month)
SELECT *, CASE WHEN Total_Spending <> 0 THEN CAST(Card_Spending AS DOUBLE) / CAST(Total_Spending AS DOUBLE) END
          AS Card_Share,
       CASE WHEN Total_Income <> 0 THEN CAST(Net_Cash_Flow AS DOUBLE) / CAST(Total_Income AS DOUBLE) END
          AS Savings_Rate
FROM m"""

# Profiles.
_BANK_COLUMNS = ["file_id", "line_no", "account_id", "owner_id", "exported_at", "Date", "Description",
                 "Withdrawals", "Deposits", "Balance"]

NULL_PROFILE_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS ord, count(*) FILTER (WHERE {c} IS NULL) AS missing_values, "
    f"count(*) AS n FROM bank_rows" for i, c in enumerate(_BANK_COLUMNS)) + """)
SELECT column_name, missing_values,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * missing_values / n END::DOUBLE AS percentage,
       CAST(row_number() OVER (ORDER BY missing_values DESC, ord) AS INTEGER) AS rank
FROM m"""

_TYPE_NAMES = {"file_id": "bigint", "line_no": "int", "account_id": "bigint", "owner_id": "bigint",
               "exported_at": "timestamp_ntz"}

COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPE_NAMES.get(c, 'string')}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS rows FROM bank_rows" for c in _BANK_COLUMNS)

SUMMARY_STATS_SQL = f"WITH {_BANK_PARSED}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(sum({c}) AS DOUBLE) / count({c}) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min({c}) AS min, max({c}) AS max FROM bank_typed"
    for c in ["Withdrawals", "Deposits", "Balance"])

STATEMENT_QUALITY_SQL = f"""WITH {_BANK_PARSED},{_CARD_PARSED},
bank_q AS (
  SELECT 'bank' AS source, account_id, count(*) AS rows, count(DISTINCT file_id) AS files,
         count(*) FILTER (WHERE date_missing) AS missing_date, count(*) FILTER (WHERE date_bad) AS unreadable_date,
         count(*) FILTER (WHERE w_bad OR p_bad OR b_bad) AS unreadable_money,
         count(*) FILTER (WHERE pDate IS NOT NULL AND NOT (w_bad OR p_bad OR b_bad)
                          AND coalesce(pW, 0) = 0 AND coalesce(pP, 0) = 0) AS no_amount,
         min(pDate) AS first_date, max(pDate) AS last_date
  FROM bank_flags GROUP BY account_id),
bank_combos AS (SELECT account_id, count(*) AS combos FROM (
  SELECT DISTINCT account_id, Date, Description, Withdrawals, Deposits, Balance FROM bank_rows) GROUP BY account_id),
card_q AS (
  SELECT 'card' AS source, account_id, count(*) AS rows, count(DISTINCT file_id) AS files,
         count(*) FILTER (WHERE date_missing) AS missing_date, count(*) FILTER (WHERE date_bad) AS unreadable_date,
         count(*) FILTER (WHERE a_bad) AS unreadable_money,
         count(*) FILTER (WHERE pDate IS NOT NULL AND NOT a_bad AND pA IS NULL) AS no_amount,
         min(pDate) AS first_date, max(pDate) AS last_date
  FROM card_flags GROUP BY account_id),
card_combos AS (SELECT account_id, count(*) AS combos FROM (
  SELECT DISTINCT account_id, Date, Category, Merchant, Amount FROM card_rows) GROUP BY account_id)
SELECT source, account_id, rows, files, missing_date, unreadable_date, unreadable_money, no_amount,
       rows - combos AS repeated, first_date, last_date FROM bank_q JOIN bank_combos USING (account_id)
UNION ALL
SELECT source, account_id, rows, files, missing_date, unreadable_date, unreadable_money, no_amount,
       rows - combos AS repeated, first_date, last_date FROM card_q JOIN card_combos USING (account_id)"""

EXPORT_FILE_PERIODS_SQL = f"""WITH files AS (
  SELECT 'bank' AS source, file_id, min(account_id) AS account_id, min(exported_at) AS exported_at,
         count(*) AS lines, arg_min([Date], line_no)[1] AS first_text, arg_max([Date], line_no)[1] AS last_text
  FROM bank_rows GROUP BY file_id
  UNION ALL
  SELECT 'card', file_id, min(account_id), min(exported_at), count(*), arg_min([Date], line_no)[1],
         arg_max([Date], line_no)[1]
  FROM card_rows GROUP BY file_id),
dated AS (
  SELECT *, {_trim('first_text')} AS tf, {_trim('last_text')} AS tl FROM files),
parsed AS (SELECT *, {_date('tf')} AS first_date, {_date('tl')} AS last_date FROM dated)
SELECT p.source, p.file_id, p.account_id, p.exported_at, p.lines, p.first_date, p.last_date,
       CASE WHEN p.first_date IS NOT NULL AND p.last_date IS NOT NULL THEN
         replace(a.account_name, ' ', '_') || '_' || strftime(p.first_date, '%Y%m%d') || '_to_' ||
         strftime(p.last_date, '%Y%m%d') || '.csv' END AS label
FROM parsed p LEFT JOIN accounts a ON a.account_id = p.account_id"""
