"""The command-line jobs run end to end on the test tables."""

from __future__ import annotations
from stagehand.session import read_table


def test_staging_into_a_database_is_never_the_source_itself():
    import pytest

    from stagehand.cli import arguments, staging_target
    from stagehand.sinks.staging import DatabaseStaging, StagingError

    options = ["stage", "--tables", "t", "--jdbc-url", "jdbc:x://h/db", "--staging-jdbc-url", "jdbc:x://h/DB/"]
    target = staging_target(None, arguments(options))
    assert isinstance(target, DatabaseStaging) and target.schema == "staging"
    with pytest.raises(StagingError):
        staging_target(None, arguments([*options, "--staging-schema", "public"]))
