"""Check delivered lines before training: pass the clean records on and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.operators.frames import aggregate, with_expressions
from sigsieve.operators.parsing import validate_lines
from sigsieve.sources import stores
from sigsieve.sources.files import join

# The stores that the job leaves in its output folder. Reading that folder skips the last one.
ACCEPTED = "outcome=accepted"
QUARANTINED = "outcome=quarantined"
VERDICTS = "_verdicts"


def validate(
    lines: DataFrame, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Put every line into exactly one of two stores, and count them by file_name and verdict.

    Accepted records are stored typed. Quarantined lines also keep their original text. Both stores
    are written in one pass, and the counts are taken from what was written and are stored as well.
    """
    routed = with_expressions(
        validate_lines(lines, [LABEL, *features]),
        {
            "line": "if(verdict = 'ok', NULL, line)",
            "outcome": "if(verdict = 'ok', 'accepted', 'quarantined')",
        },
    )
    stores.write_partitioned(routed, output, "outcome", ["accepted", "quarantined"])
    stored = stores.read_store(lines.sparkSession, output, routed.schema)
    counts = aggregate(
        stored,
        ["file_name", "verdict"],
        n_lines="count(*)",
        first_line_id="min(line_id)",
    )
    return stores.materialize(counts, join(output, VERDICTS))
