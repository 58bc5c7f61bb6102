"""Statements and the comparison of runs on small made-up rows, one for each outcome."""

from __future__ import annotations

from decimal import Decimal
from ledgermatch.operators.statements import invoice_rows, invoice_status

ROWS = "row_id long, currency string, amount decimal(38,5), text string"


def test_each_invoice_status(spark):
    paid = [
        (1, "eur", 10, "INV-1"), (2, "eur", 10, "for inv-2 and INV-9"), (3, "eur", 6, "INV- INV-3x"), (4, "eur", 4, "INV-3"), (4, "eur", 4, "INV-3"),
        (5, "eur", 7, "INV-4"), (6, "eur", 7, "inv-4"), (7, "eur", 7, "INV-5"), (8, None, 3, "INV-7"), (9, "eur", 3, "no number: INV-"), (10, "eur", 3, None),
    ]
    received = [(1, "eur", 10, "INV-2"), (2, "eur", 10, "INV-3"), (3, "eur", 7, "INV-4"), (4, "eur", 8, "INV-5"), (5, "eur", 1, "INV-6"), (6, None, 3, "INV-7")]
    sides = (invoice_rows(spark.createDataFrame([(i, c, Decimal(a), t) for i, c, a, t in rows], ROWS), "text") for rows in (paid, received))
    found = {r.invoice: (r.status, r.payment_rows, int(r.paid)) for r in invoice_status(*sides).collect()}
    assert found == {
        "1": ("not_at_bank", 1, 10), "2": ("settled", 1, 10), "3": ("settled", 2, 10), "4": ("entered_twice", 2, 14),
        "5": ("different", 1, 7), "6": ("not_in_books", 0, 0), "7": ("settled", 1, 3),
    }
