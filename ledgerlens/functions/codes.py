"""Code lists and labels of the bank's source systems and of the risk model.

The raw tables use Czech abbreviations. The decoded English labels and the Vietnamese
report labels are part of the published model: dashboards filter on them, so they must
stay exactly as written here. Every label has a stable code next to it; logic reads codes.
"""

# Statement frequency codes of bank_account.frequency and their English labels.
FREQUENCY_LABELS = {
    "POPLATEK MESICNE": "Monthly",
    "POPLATEK TYDNE": "Weekly",
    "POPLATEK PO OBRATU": "After transaction",
}

# Raw trans.type codes and the direction they mean (two debit codes exist).
DIRECTION_LABELS = {
    "PRIJEM": "Credit",
    "VYDAJ": "Debit",
    "VYBER": "Debit",
}

# Raw trans.operation codes; NULL marks an interest credit posted by the bank.
OPERATION_NULL_LABEL = "Interest credit"
OPERATION_LABELS = {
    "VYBER": "Cash withdrawal",
    "VKLAD": "Cash deposit",
    "PREVOD NA UCET": "Transfer out",
    "PREVOD Z UCTU": "Transfer in",
    "VYBER KARTOU": "Card withdrawal",
}

# Raw trans.k_symbol purpose codes, matched after trimming Unicode space separators.
PURPOSE_LABELS = {
    "UROK": "Interest credited",
    "SANKC. UROK": "Penalty interest",
    "SLUZBY": "Service fee",
    "SIPO": "Household payment",
    "DUCHOD": "Pension",
    "POJISTNE": "Insurance payment",
    "UVER": "Loan payment",
}

PENALTY_PURPOSE = "Penalty interest"
CREDIT = "Credit"
DEBIT = "Debit"

# Age bands of account owners: (code, label), youngest first.
AGE_BANDS = [
    ("UNDER_30", "1. Dưới 30"),
    ("30_44", "2. 30–44"),
    ("45_59", "3. 45–59"),
    ("60_PLUS", "4. 60 trở lên"),
]

# Churn-risk segments: (code, label).
RISK_SEGMENTS = [
    ("ACTIVE", "1. Hoạt động"),
    ("WARNING", "2. Cảnh báo"),
    ("DORMANT", "3. Ngủ đông"),
]
AT_RISK_CODES = ("WARNING", "DORMANT")

# Balance tiers: (code, label), highest first.
BALANCE_TIERS = [
    ("VERY_HIGH", "1. Rất cao (≥100k)"),
    ("HIGH", "2. Cao (50–100k)"),
    ("MEDIUM", "3. Trung bình (20–50k)"),
    ("LOW", "4. Thấp (<20k)"),
]

# Reasons behind a risk label: (code, label).
RISK_REASONS = [
    ("NONE", "0. Không có dấu hiệu"),
    ("DECLINING", "1. Số dư giảm 3 tháng"),
    ("STOPPED", "2. Ngừng giao dịch"),
]

