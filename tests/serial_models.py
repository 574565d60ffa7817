"""Plain one-request-at-a-time models of the ordered batch operators, used as test oracles.

They read small pandas frames and apply requests in seq order exactly as a desk clerk would.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd

EMAIL = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\Z")


def _norm(s):
    return None if s is None or (isinstance(s, float) and pd.isna(s)) else str(s).strip().lower()


def _ledger(issues: pd.DataFrame) -> pd.DataFrame:
    led = issues.drop_duplicates("issue_id").copy()
    led["status"] = led["status"].map(_norm)
    return led


def issue_serial(requests, books, students, issues, limit=3):
    req = requests[requests.route == "issue"].drop_duplicates("seq").sort_values("seq")
    free = dict(zip(books.book_id, books.available_copies))
    status = dict(zip(students.student_id, students.status.map(_norm)))
    led = _ledger(issues)
    open_ = led[led.status.isin(["issued", "overdue"])].groupby("student_id").size().to_dict()
    out = {}
    for r in req.itertuples():
        days = 14 if pd.isna(r.issue_days) else int(r.issue_days)
        b = None if pd.isna(r.book_id) else int(r.book_id)
        s = None if pd.isna(r.student_id) else int(r.student_id)
        if not 1 <= days <= 90:
            o = "INVALID_REQUEST"
        elif b not in free or free[b] <= 0:
            o = "NO_COPIES"
        elif s not in status:
            o = "STUDENT_NOT_FOUND"
        elif status[s] != "active":
            o = "STUDENT_NOT_ACTIVE"
        elif open_.get(s, 0) >= limit:
            o = "LOAN_LIMIT"
        else:
            o = "OK"
            free[b] -= 1
            open_[s] = open_.get(s, 0) + 1
        out[int(r.seq)] = o
    return out


def return_serial(requests, books, issues):
    req = requests[requests.route == "return"].drop_duplicates("seq").sort_values("seq")
    led = _ledger(issues)
    st = dict(zip(led.issue_id, led.status))
    bk = dict(zip(led.issue_id, led.book_id))
    avail = dict(zip(books.book_id, books.available_copies))
    total = dict(zip(books.book_id, books.total_copies))
    out = {}
    for r in req.itertuples():
        i = None if pd.isna(r.issue_id) else int(r.issue_id)
        if i not in st:
            o = "LOAN_NOT_FOUND"
        elif st[i] == "returned":
            o = "ALREADY_RETURNED"
        else:
            b = bk[i]
            if b in total and avail[b] + 1 > total[b]:
                o = "STOCK_OVERFLOW"
            else:
                o = "OK"
                st[i] = "returned"
                if b in total:
                    avail[b] += 1
        out[int(r.seq)] = o
    return out


def pay_serial(requests, issues, payments):
    req = requests[requests.route == "pay_fine"].drop_duplicates("seq").sort_values("seq")
    led = _ledger(issues)
    paid = payments.drop_duplicates("payment_id").groupby("issue_id").amount_paid.sum().to_dict()
    bal = {int(i): Decimal(f) - Decimal(paid.get(i, 0)) for i, f in zip(led.issue_id, led.fine_amount)}
    out = {}
    for r in req.itertuples():
        i = None if pd.isna(r.issue_id) else int(r.issue_id)
        a = r.amount
        if i not in bal:
            out[int(r.seq)] = ("LOAN_NOT_FOUND", None)
        elif a is None or (isinstance(a, float) and pd.isna(a)) or a <= 0:
            out[int(r.seq)] = ("NON_POSITIVE", bal[i])
        elif a > bal[i]:
            out[int(r.seq)] = ("EXCEEDS_BALANCE", bal[i])
        else:
            bal[i] -= a
            out[int(r.seq)] = ("OK", bal[i])
    return out


def patch_students_serial(requests, students):
    """Outcome per seq of student patches, checking e-mail / phone uniqueness at each point in time."""
    import unicodedata

    def key(v):
        if v is None:
            return None
        v = unicodedata.normalize("NFD", str(v).rstrip())
        return "".join(ch for ch in v if not unicodedata.combining(ch)).casefold()

    fields = ["full_name", "email", "phone", "department", "semester", "address", "status"]
    cur = {int(r.student_id): {"email": key(r.email), "phone": key(r.phone)} for r in students.itertuples()}
    req = requests[requests.route == "student_update"].drop_duplicates("seq").sort_values("seq")
    import re
    email_re = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\Z")
    out = {}
    for r in req.itertuples():
        named = [f for f in (list(r.set_fields) if r.set_fields is not None else []) if f in fields]
        st = r.student or {}
        sid = None if pd.isna(r.student_id) else int(r.student_id)
        if not named:
            out[int(r.seq)] = "EMPTY_PATCH"
            continue
        if sid not in cur:
            out[int(r.seq)] = "NOT_FOUND"
            continue
        vals = {f: st.get(f) for f in named}
        bad = any(f in ("full_name", "email", "phone", "status") and vals[f] is None for f in named)
        if "email" in vals and vals["email"] is not None and not email_re.match(vals["email"]):
            bad = True
        if "semester" in vals and vals["semester"] is not None and not 1 <= vals["semester"] <= 12:
            bad = True
        if "status" in vals and vals["status"] is not None and vals["status"].strip().lower() not in ("active", "inactive", "blocked"):
            bad = True
        if bad:
            out[int(r.seq)] = "INVALID_REQUEST"
            continue
        clash = False
        for f in ("email", "phone"):
            if f in vals:
                k = key(vals[f])
                if any(o != sid and cur[o][f] == k for o in cur):
                    clash = True
        if clash:
            out[int(r.seq)] = "DUPLICATE_KEY"
            continue
        for f in ("email", "phone"):
            if f in vals:
                cur[sid][f] = key(vals[f])
        out[int(r.seq)] = "OK"
    return out


def _key(v):
    """Text as unique keys compare it: without case, accents and trailing spaces."""
    import unicodedata

    return None if v is None else "".join(ch for ch in unicodedata.normalize("NFD", v.rstrip()) if not unicodedata.combining(ch)).casefold()


class Desk:
    """The whole desk, one request after another. ``tables`` holds the rows of each table as dicts."""

    def __init__(self, tables, limit=3, day=dt.date(2026, 2, 1), rate=5, cap=500):
        rows = lambda name, key: {r[key]: dict(r) for r in tables[name]}
        self.limit, self.day, self.rate, self.cap = limit, day, rate, cap
        self.lookups = {k: rows(t, f"{k}_id") for k, t in (("category", "categories"), ("publisher", "publishers"), ("author", "authors"))}
        self.books, self.students, self.loans = rows("books", "book_id"), rows("students", "student_id"), rows("book_issues", "issue_id")
        self.payments = rows("fine_payments", "payment_id")
        self.links = {(r["book_id"], r["author_id"]) for r in tables["book_authors"]}
        self.last = {n: max(t, default=0) for n, t in [*self.lookups.items(), ("book", self.books), ("student", self.students),
                                                       ("loan", self.loans), ("payment", self.payments)]}
        for loan in self.loans.values():
            loan["status"] = _norm(loan["status"])
        self.paid = defaultdict(Decimal)
        for p in self.payments.values():
            self.paid[p["issue_id"]] += p["amount_paid"]
        self.audit, self.outcomes = [], {}

    def new_id(self, kind):
        self.last[kind] += 1
        return self.last[kind]

    def log(self, r, table, action, key, details):
        self.audit.append((r["seq"], table, action, key, details))

    def log_stock(self, r, b, total, free):
        self.log(r, "books", "UPDATE", b["book_id"], f"title={b['title']} | total_copies:{total}->{b['total_copies']} | available_copies:{free}->{b['available_copies']}")

    def run(self, requests):
        for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
            found = getattr(self, r["route"], lambda r: self.lookup(r, r["route"].removesuffix("_create")))(r)
            self.outcomes[r["seq"]] = found if isinstance(found, tuple) else (found, None)
        return self

    def lookup(self, r, kind):
        name, rows = r["name"], self.lookups[kind]
        if name is None or not 1 <= len(name) <= 150 or len(name.strip()) > (80 if kind == "category" else 120):
            return "INVALID_REQUEST"
        if _key(name.strip()) in {_key(x[f"{kind}_name"]) for x in rows.values()}:
            return "DUPLICATE_KEY"
        i = self.new_id(kind)
        rows[i] = {f"{kind}_id": i, f"{kind}_name": name.strip()}
        return "OK", i

    def author_error(self, ids):
        for n, i in enumerate(ids or []):
            if i not in self.lookups["author"]:
                return "BAD_REFERENCE"
            if i in ids[:n]:
                return "DUPLICATE_KEY"
        return None

    def book_create(self, r):
        b = defaultdict(lambda: None, r["book"] or {})
        if not (10 <= len(b["isbn"] or "") <= 20 and 1 <= len(b["title"] or "") <= 200 and (b["total_copies"] if b["total_copies"] is not None else -1) >= 0
                and (b["price"] if b["price"] is not None else -1) >= 0 and b["category_id"] is not None and b["publisher_id"] is not None):
            return "INVALID_REQUEST"
        if b["isbn"].strip().lower() in {x["isbn"].strip().lower() for x in self.books.values()}:
            return "DUPLICATE_KEY"
        if b["category_id"] not in self.lookups["category"] or b["publisher_id"] not in self.lookups["publisher"]:
            return "BAD_REFERENCE"
        authors = b.pop("author_ids")
        if self.author_error(authors):
            return self.author_error(authors)
        i = self.new_id("book")
        self.books[i] = {**b, "book_id": i, "isbn": b["isbn"].strip(), "available_copies": b["total_copies"], "status": "active"}
        self.links |= {(i, a) for a in authors or []}
        return "OK", i

    def book_update(self, r):
        new, named = r["book"] or {}, set(r["set_fields"] or [])
        fields = named & {"title", "category_id", "publisher_id", "edition", "publication_year", "total_copies", "shelf_location", "price", "status"}
        if not fields and "author_ids" not in named:
            return "EMPTY_PATCH"
        b = self.books.get(r["book_id"])
        if b is None:
            return "NOT_FOUND"
        value = {f: new.get(f) for f in fields}
        if (any(value.get(f, 0) is None for f in ("title", "category_id", "publisher_id", "total_copies", "price", "status"))
                or value.get("total_copies", 0) < 0 or value.get("price", 0) < 0 or _norm(value.get("status", "active")) not in ("active", "discontinued")):
            return "INVALID_REQUEST"
        if any(f"{k}_id" in value and value[f"{k}_id"] not in self.lookups[k] for k in ("category", "publisher")):
            return "BAD_REFERENCE"
        authors = new.get("author_ids") if "author_ids" in named else None
        if self.author_error(authors):
            return self.author_error(authors)
        total, free = b["total_copies"], b["available_copies"]
        b.update(value)
        if "total_copies" in value:
            b["available_copies"] = max(0, b["total_copies"] - (total - free))
        if authors is not None:
            self.links = {x for x in self.links if x[0] != b["book_id"]} | {(b["book_id"], a) for a in authors}
        if fields:
            self.log_stock(r, b, total, free)
        return "OK"

    def book_delete(self, r):
        b = self.books.get(r["book_id"])
        if b is None:
            return "NOT_FOUND"
        if any(x["book_id"] == b["book_id"] for x in self.loans.values()):
            b["status"] = "discontinued"
            self.log_stock(r, b, b["total_copies"], b["available_copies"])
            return "SOFT_DELETED"
        self.log(r, "books", "DELETE", b["book_id"], f"title={b['title']} | isbn={b['isbn']}")
        self.links = {x for x in self.links if x[0] != b["book_id"]}
        del self.books[b["book_id"]]
        return "DELETED"

    def student_create(self, r):
        s = defaultdict(lambda: None, r["student"] or {})
        size = lambda f, lo, hi: lo <= len(s[f] or "") <= hi
        if not (size("roll_number", 2, 30) and size("full_name", 2, 100) and size("phone", 7, 15) and EMAIL.match(s["email"] or "")
                and (s["semester"] is None or 1 <= s["semester"] <= 12)):
            return "INVALID_REQUEST"
        if any(_key(s[f]) == _key(x[f]) for f in ("roll_number", "email", "phone") for x in self.students.values()):
            return "DUPLICATE_KEY"
        i = self.new_id("student")
        self.students[i] = {**s, "student_id": i, "status": "active"}
        return "OK", i

    def student_update(self, r):
        fields = set(r["set_fields"] or []) & {"full_name", "email", "phone", "department", "semester", "address", "status"}
        if not fields:
            return "EMPTY_PATCH"
        s, value = self.students.get(r["student_id"]), {f: (r["student"] or {}).get(f) for f in fields}
        if s is None:
            return "NOT_FOUND"
        if (any(value.get(f, "") is None for f in ("full_name", "email", "phone", "status")) or ("email" in value and not EMAIL.match(value["email"]))
                or not 1 <= (value.get("semester") if value.get("semester") is not None else 1) <= 12
                or _norm(value.get("status", "active")) not in ("active", "inactive", "blocked")):
            return "INVALID_REQUEST"
        if any(_key(value[f]) == _key(x[f]) for f in ("email", "phone") if f in value for x in self.students.values() if x is not s):
            return "DUPLICATE_KEY"
        old = s["status"]
        s.update(value)
        self.log(r, "students", "UPDATE", s["student_id"], f"status:{old}->{s['status']}")
        return "OK"

    def student_delete(self, r):
        s = self.students.get(r["student_id"])
        if s is None:
            return "NOT_FOUND"
        if any(x["student_id"] == s["student_id"] for x in self.loans.values()):
            self.log(r, "students", "UPDATE", s["student_id"], f"status:{s['status']}->inactive")
            s["status"] = "inactive"
            return "SOFT_DELETED"
        self.log(r, "students", "DELETE", s["student_id"], f"name={s['full_name']} | roll={s['roll_number']}")
        del self.students[s["student_id"]]
        return "DELETED"

    def issue(self, r):
        days, b, s = r["issue_days"] if r["issue_days"] is not None else 14, self.books.get(r["book_id"]), self.students.get(r["student_id"])
        if not 1 <= days <= 90:
            return "INVALID_REQUEST"
        if b is None or b["available_copies"] <= 0:
            return "NO_COPIES"
        if s is None:
            return "STUDENT_NOT_FOUND"
        if _norm(s["status"]) != "active":
            return "STUDENT_NOT_ACTIVE"
        if sum(x["student_id"] == s["student_id"] and x["status"] in ("issued", "overdue") for x in self.loans.values()) >= self.limit:
            return "LOAN_LIMIT"
        i = self.new_id("loan")
        self.loans[i] = {"issue_id": i, "book_id": b["book_id"], "student_id": s["student_id"], "status": "issued", "fine_amount": Decimal(0),
                         "fine_paid": False, "due_date": self.day + dt.timedelta(days), "return_date": None}
        b["available_copies"] -= 1
        self.log_stock(r, b, b["total_copies"], b["available_copies"] + 1)
        return "OK", i

    def __getattr__(self, name):
        if name == "return":  # a keyword can't name a method
            return self.take_back
        raise AttributeError(name)

    def take_back(self, r):
        loan = self.loans.get(r["issue_id"])
        if loan is None:
            return "LOAN_NOT_FOUND"
        if loan["status"] == "returned":
            return "ALREADY_RETURNED"
        b = self.books.get(loan["book_id"])
        if b and b["available_copies"] + 1 > b["total_copies"]:
            return "STOCK_OVERFLOW"
        fine = Decimal(min(max((self.day - loan["due_date"]).days, 0) * self.rate, self.cap))
        loan.update(status="returned", return_date=self.day, fine_amount=fine, fine_paid=fine == 0)
        if b:
            b["available_copies"] += 1
            self.log_stock(r, b, b["total_copies"], b["available_copies"] - 1)
        return "OK"

    def pay_fine(self, r):
        loan, amount = self.loans.get(r["issue_id"]), r["amount"]
        if loan is None:
            return "LOAN_NOT_FOUND"
        if amount is None or amount <= 0:
            return "NON_POSITIVE"
        if amount > loan["fine_amount"] - self.paid[r["issue_id"]]:
            return "EXCEEDS_BALANCE"
        i = self.new_id("payment")
        self.payments[i] = {"payment_id": i, "issue_id": r["issue_id"], "amount_paid": amount}
        self.paid[r["issue_id"]] += amount
        loan["fine_paid"] = loan["fine_paid"] or self.paid[r["issue_id"]] >= loan["fine_amount"]
        self.log(r, "fine_payments", "INSERT", i, f"issue_id={r['issue_id']} | amount={amount:.2f}")
        return "OK", i
