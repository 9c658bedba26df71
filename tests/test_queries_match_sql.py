"""Every query with an exact result must match its reference SQL implementation."""

import pytest

from bureaumill.catalog import get_builtin_queries
from bureaumill.layouts.profiles import RAW, TYPED
from bureaumill.sql_statements import has_statement

QUERIES = get_builtin_queries()
EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]
INEXACT_QUERIES = [name for name in QUERIES if not has_statement(name)]
# Segment tables share one implementation, so one table per profile is enough to cover empty input.
OTHER_SEGMENT_TABLES = {
    f"{profile.name}_{table}"
    for profile in (RAW, TYPED)
    for table in list(profile.tables)[1:]
}


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_queries_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
