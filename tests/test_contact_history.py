"""Versions of contacts, and the call records' schema as CSV."""

from __future__ import annotations

import pytest

from propensa.plans import contacts_state as C
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_history_matches_sql(request, spark, folder):
    tables = request.getfixturevalue(folder)
    out = C.contacts_current_history(spark, tables)
    assert_same(out, C.CONTACTS_CURRENT_HISTORY_SQL, tables)
    assert out.filter("is_current").count() == C.contacts_current(spark, tables).count()
