"""Declared schemas, event vocabulary and user-facing messages."""

from pyspark.sql import types as T

# The business time zone: a "local day" (work_date) is an instant's date here.
BUSINESS_TZ = "America/Los_Angeles"

# The six punch types of the clock.
EVENT_TYPES = ("IN", "OUT", "MEAL_START", "MEAL_END", "PAID10_START", "PAID10_END")

# Allowance of a paid break; the excess is unpaid overage.
PAID_BREAK_ALLOWANCE_US = 10 * 60 * 1_000_000

# Completed paid breaks allowed per local day.
PAID_BREAKS_PER_DAY = 2

# Employee search returns at most this many rows.
SEARCH_LIMIT = 50

STAFF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("pin_hash", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

PUNCHES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("kiosk_id", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PUNCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("kiosk_id", T.StringType()),
])

FIX_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("reason", T.StringType()),
])

HIRE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("pin", T.StringType()),
])

ACTIVATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("is_active", T.StringType()),
])

TABLES = {
    "staff": STAFF,
    "punches": PUNCHES,
    "punch_requests": PUNCH_REQUESTS,
    "fix_requests": FIX_REQUESTS,
    "hire_requests": HIRE_REQUESTS,
    "activation_requests": ACTIVATION_REQUESTS,
}

# Output columns of the per-employee-day report, in order.
DAILY_COLUMNS = (
    "employee_id", "employee_code", "full_name", "work_date", "in_time", "out_time",
    "gross_us", "meal_us", "paid10_count", "paid10_overage_us", "net_us",
)

MEASURES = ("gross_us", "meal_us", "paid10_count", "paid10_overage_us", "net_us")

# Messages the clock shows for each rejection, keyed by rule.
RULE_MESSAGES = {
    "required": "employee_code and event_type are required",
    "invalid_type": "Invalid event_type",
    "not_found": "Employee not found",
    "inactive": "Employee is inactive",
    "V1": "Already clocked in. Cannot punch IN again.",
    "V2": "Not clocked in. Cannot punch OUT.",
    "V3": "Meal break is active. End meal break before punching OUT.",
    "V4": "Paid 10-minute break is active. End it before punching OUT.",
    "V5": "Not clocked in. Cannot start meal break.",
    "V6": "Meal break already active.",
    "V7": "Paid 10-minute break is active. End it before starting a meal break.",
    "V8": "No active meal break to end.",
    "V9": "Not clocked in. Cannot start a paid 10-minute break.",
    "V10": "Meal break is active. Cannot start a paid 10-minute break during meal.",
    "V11": "Paid 10-minute break already active.",
    "V12": "You already used your 2 paid 10-minute breaks for today.",
    "V13": "No active paid 10-minute break to end.",
}

# Messages for rejected correction requests.
CORRECTION_MESSAGES = {
    "required": "employee_id, event_type, and event_time are required",
    "invalid_type": "Invalid event_type",
    "not_found": "Employee not found",
    "invalid_time": "Invalid event_time",
}

# Messages for rejected employee-table changes.
HIRE_MESSAGES = {
    "required": "employee_code, full_name, and pin are required",
    "duplicate_code": "Employee code already exists",
}
ACTIVATION_MESSAGES = {
    "invalid_value": "is_active must be true/false",
    "not_found": "Employee not found",
}

# Status labels of the live board, in precedence order.
STATUS_PAID = "On paid 10-min break"
STATUS_MEAL = "On meal break"
STATUS_IN = "Clocked in"
STATUS_NONE = "Not clocked in"

# Default local wall-clock times the admin screen proposes for missing punches.
SUGGESTED_TIMES = {"OUT": "22:00", "MEAL_END": "12:30", "PAID10_END": "10:10"}
