"""Declared schemas of the twelve library tables and of the write-request log.

Each table is a list of (column, type, default) triples. A default is a SQL expression used when an
export lacks the column entirely; ``None`` means the column defaults to NULL. ``"now"`` stands for the
load time and ``"today"`` for the load date.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
D, TS, NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()
MONEY = T.DecimalType(8, 2)

BOOK_REQUEST = T.StructType([
    T.StructField("isbn", S), T.StructField("title", S), T.StructField("category_id", L),
    T.StructField("publisher_id", L), T.StructField("edition", S), T.StructField("publication_year", I),
    T.StructField("total_copies", I), T.StructField("shelf_location", S), T.StructField("price", MONEY),
    T.StructField("status", S), T.StructField("author_ids", T.ArrayType(L)),
])

STUDENT_REQUEST = T.StructType([
    T.StructField("roll_number", S), T.StructField("full_name", S), T.StructField("email", S),
    T.StructField("phone", S), T.StructField("department", S), T.StructField("semester", I),
    T.StructField("address", S), T.StructField("status", S),
])

TABLES: dict[str, list[tuple]] = {
    "settings": [("setting_key", S, None), ("setting_value", S, None), ("description", S, None),
                 ("updated_at", TS, "now")],
    "admins": [("admin_id", L, None), ("username", S, None), ("password_hash", S, None),
               ("full_name", S, None), ("email", S, None), ("role", S, "'librarian'"),
               ("is_active", B, "true"), ("last_login", NTZ, None), ("created_at", TS, "now")],
    "admin_sessions": [("session_id", S, None), ("admin_id", L, None), ("token_hash", S, None),
                       ("ip_address", S, None), ("user_agent", S, None), ("created_at", TS, "now"),
                       ("expires_at", NTZ, None), ("is_active", B, "true")],
    "categories": [("category_id", L, None), ("category_name", S, None), ("description", S, None)],
    "publishers": [("publisher_id", L, None), ("publisher_name", S, None), ("address", S, None),
                   ("contact_email", S, None), ("phone", S, None)],
    "authors": [("author_id", L, None), ("author_name", S, None), ("nationality", S, None)],
    "books": [("book_id", L, None), ("isbn", S, None), ("title", S, None), ("category_id", L, None),
              ("publisher_id", L, None), ("edition", S, None), ("publication_year", I, None),
              ("total_copies", I, "1"), ("available_copies", I, "1"), ("shelf_location", S, None),
              ("price", MONEY, "0.00"), ("status", S, "'active'"), ("added_on", TS, "now"),
              ("updated_at", TS, "now")],
    "book_authors": [("book_id", L, None), ("author_id", L, None)],
    "students": [("student_id", L, None), ("roll_number", S, None), ("full_name", S, None),
                 ("email", S, None), ("phone", S, None), ("department", S, None), ("semester", I, None),
                 ("address", S, None), ("membership_date", D, "today"), ("status", S, "'active'"),
                 ("created_at", TS, "now")],
    "book_issues": [("issue_id", L, None), ("book_id", L, None), ("student_id", L, None),
                    ("issue_date", D, "today"), ("due_date", D, None), ("return_date", D, None),
                    ("fine_amount", MONEY, "0.00"), ("fine_paid", B, "false"), ("status", S, "'issued'"),
                    ("issued_by", L, None), ("returned_to", L, None), ("remarks", S, None)],
    "fine_payments": [("payment_id", L, None), ("issue_id", L, None), ("amount_paid", MONEY, None),
                      ("payment_date", NTZ, "now"), ("collected_by", L, None)],
    "api_requests": [("seq", L, None), ("received_at", TS, None), ("admin_id", L, None), ("route", S, None),
                     ("book_id", L, None), ("student_id", L, None), ("issue_id", L, None),
                     ("issue_days", I, None), ("amount", MONEY, None), ("set_fields", T.ArrayType(S), None),
                     ("book", BOOK_REQUEST, None), ("student", STUDENT_REQUEST, None), ("name", S, None)],
}

# Table names in load order; the first eleven are the library's tables, the last is the request log.
TABLE_NAMES = tuple(TABLES)

# Enumeration columns normalised (trimmed, lower-cased) on load.
ENUM_COLUMNS = {"books": ["status"], "students": ["status"], "book_issues": ["status"], "admins": ["role"]}

# Allowed values of the enumeration columns.
ENUM_DOMAINS = {
    ("admins", "role"): ("super_admin", "librarian"),
    ("books", "status"): ("active", "discontinued"),
    ("students", "status"): ("active", "inactive", "blocked"),
    ("book_issues", "status"): ("issued", "returned", "overdue", "lost"),
    ("audit_log", "action"): ("INSERT", "UPDATE", "DELETE"),
}

# Maximum string lengths declared for each column.
MAX_LENGTHS = {
    "settings": {"setting_key": 50, "setting_value": 255, "description": 255},
    "admins": {"username": 50, "password_hash": 255, "full_name": 100, "email": 120},
    "admin_sessions": {"session_id": 36, "token_hash": 64, "ip_address": 45, "user_agent": 255},
    "categories": {"category_name": 80, "description": 255},
    "publishers": {"publisher_name": 120, "address": 255, "contact_email": 120, "phone": 20},
    "authors": {"author_name": 120, "nationality": 60},
    "books": {"isbn": 20, "title": 200, "edition": 30, "shelf_location": 30},
    "students": {"roll_number": 30, "full_name": 100, "email": 120, "phone": 15, "department": 80,
                 "address": 255},
    "book_issues": {"remarks": 255},
}

# Columns declared NOT NULL.
NOT_NULL = {
    "settings": ["setting_key", "setting_value", "updated_at"],
    "admins": ["admin_id", "username", "password_hash", "full_name", "email", "role", "is_active", "created_at"],
    "admin_sessions": ["session_id", "admin_id", "token_hash", "created_at", "expires_at", "is_active"],
    "categories": ["category_id", "category_name"],
    "publishers": ["publisher_id", "publisher_name"],
    "authors": ["author_id", "author_name"],
    "books": ["book_id", "isbn", "title", "category_id", "publisher_id", "total_copies", "available_copies",
              "price", "status", "added_on", "updated_at"],
    "book_authors": ["book_id", "author_id"],
    "students": ["student_id", "roll_number", "full_name", "email", "phone", "membership_date", "status",
                 "created_at"],
    "book_issues": ["issue_id", "book_id", "student_id", "issue_date", "due_date", "fine_amount", "fine_paid",
                    "status"],
    "fine_payments": ["payment_id", "issue_id", "amount_paid", "payment_date"],
}

# Primary keys of each table.
PRIMARY_KEYS = {
    "settings": ["setting_key"], "admins": ["admin_id"], "admin_sessions": ["session_id"],
    "categories": ["category_id"], "publishers": ["publisher_id"], "authors": ["author_id"],
    "books": ["book_id"], "book_authors": ["book_id", "author_id"], "students": ["student_id"],
    "book_issues": ["issue_id"], "fine_payments": ["payment_id"],
}


def struct_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t, _ in TABLES[name]])
