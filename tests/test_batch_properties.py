"""Random small batches: set-wise processing equals one-at-a-time processing."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendspark.operators import circulation as C

from .builders import M, book, loan, request, student, tables
from .serial_models import issue_serial, pay_serial

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

issue_req = st.tuples(st.integers(1, 4), st.integers(1, 5), st.sampled_from([None, 7, 14, 0, 95]))


@SETTINGS
@given(free=st.lists(st.integers(-1, 3), min_size=3, max_size=3),
       open_loans=st.lists(st.integers(0, 4), min_size=4, max_size=4),
       statuses=st.lists(st.sampled_from(["active", "Active ", "blocked", "inactive"]), min_size=4, max_size=4),
       reqs=st.lists(issue_req, min_size=1, max_size=30))
def test_issue_batch_equals_serial(spark, free, open_loans, statuses, reqs):
    books = [book(i + 1, total=5, available=f) for i, f in enumerate(free)]
    students = [student(i + 1, status=s) for i, s in enumerate(statuses)]
    ledger, n = [], 1000
    for sid, k in enumerate(open_loans, start=1):
        for _ in range(k):
            n += 1
            ledger.append(loan(n, 1, sid, status="issued"))
    requests = [request(i + 1, "issue", book_id=b, student_id=s, issue_days=d) for i, (b, s, d) in enumerate(reqs)]
    t = tables(spark, books=books, students=students, book_issues=ledger, api_requests=requests)
    got = {r.seq: r.outcome for r in C.issue_books(t, "2026-02-01").outcomes.collect()}
    cols = ["seq", "route", "book_id", "student_id", "issue_days"]
    req_pd = pd.DataFrame([{c: r.get(c) for c in cols} for r in requests])
    exp = issue_serial(req_pd, pd.DataFrame(books), pd.DataFrame(students),
                       pd.DataFrame(ledger, columns=["issue_id", "book_id", "student_id", "status"]))
    assert got == exp


@SETTINGS
@given(fines=st.lists(st.integers(0, 300), min_size=3, max_size=3),
       pays=st.lists(st.tuples(st.integers(1, 4), st.integers(-20, 200)), min_size=1, max_size=30))
def test_payment_batch_equals_serial(spark, fines, pays):
    ledger = [loan(i + 1, 1, 1, status="returned", fine_amount=M(f)) for i, f in enumerate(fines)]
    requests = [request(i + 1, "pay_fine", issue_id=l, amount=M(a)) for i, (l, a) in enumerate(pays)]
    t = tables(spark, books=[book(1)], students=[student(1)], book_issues=ledger, api_requests=requests)
    got = {r.seq: (r.outcome, r.balance_after) for r in C.pay_fines(t).outcomes.collect()}
    req_pd = pd.DataFrame([{"seq": r["seq"], "route": r["route"], "issue_id": r["issue_id"], "amount": r["amount"]}
                           for r in requests])
    exp = pay_serial(req_pd, pd.DataFrame(ledger)[["issue_id", "fine_amount", "status"]],
                     pd.DataFrame(columns=["payment_id", "issue_id", "amount_paid"]))
    assert got == exp


# Made-up e-mail addresses and phone numbers, few enough that most patches contest a value.
EMAILS = ["a@x.org", "A@X.org", "b@x.org", "c@x.org"]
PHONES = ["1111111", "2222222", "3333333"]
patch_req = st.tuples(st.integers(1, 4), st.sampled_from(["email", "phone", "both", "name"]),
                      st.integers(0, 3), st.integers(0, 2))


@SETTINGS
@given(stored=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=3, max_size=3),
       reqs=st.lists(patch_req, min_size=1, max_size=20))
def test_patch_batch_equals_serial(spark, stored, reqs):
    from lendspark.operators import masterdata as Mo

    from .serial_models import patch_students_serial
    students = [student(i + 1, email=EMAILS[e], phone=PHONES[p]) for i, (e, p) in enumerate(stored)]
    requests = []
    for i, (sid, kind, e, p) in enumerate(reqs):
        fields = {"email": ["email"], "phone": ["phone"], "both": ["email", "phone"], "name": ["full_name"]}[kind]
        body = {"email": EMAILS[e], "phone": PHONES[p], "full_name": "Made Up Name"}
        requests.append(request(i + 1, "student_update", student_id=sid, set_fields=fields,
                                student={f: body[f] for f in fields}))
    t = tables(spark, students=students, api_requests=requests)
    got = {r.seq: r.outcome for r in Mo.patch_students(t).outcomes.collect()}
    req_pd = pd.DataFrame([{"seq": r["seq"], "route": r["route"], "student_id": r["student_id"],
                            "set_fields": r["set_fields"], "student": r["student"]} for r in requests])
    assert got == patch_students_serial(req_pd, pd.DataFrame(students))
