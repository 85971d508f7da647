"""Incremental progress tracking: the input state that each derived table was computed from."""

import json
from collections.abc import Mapping
from datetime import date

from tierhouse.operators.partitions import Period
from tierhouse.sources.folders import read_text, write_text
from tierhouse.sources.table import Table

# The partition fingerprints of each input table, keyed by table name.
InputFingerprints = Mapping[str, Mapping[Period, str]]

# Stored in the derived table's directory, so a full refresh resets it along with the data. The
# leading underscore hides it from readers.
_PROGRESS_FILE = "_progress.json"


def read_progress(target: Table) -> dict:
    """Read a table's progress metadata. A missing or truncated file is treated as empty."""
    try:
        return json.loads(read_text(target.spark, f"{target.path}/{_PROGRESS_FILE}"))
    except json.JSONDecodeError:
        return {}


def update_progress(target: Table, **metadata: object) -> None:
    """Add or overwrite entries in a table's progress metadata."""
    progress_json = json.dumps(read_progress(target) | metadata, default=date.isoformat)
    write_text(target.spark, f"{target.path}/{_PROGRESS_FILE}", progress_json)


def unprocessed_partitions(
    target: Table, inputs: InputFingerprints
) -> dict[str, set[Period]]:
    """Return each input's partitions written or removed since `target` last committed progress.

    Comparing fingerprints needs no timestamps or lookback window, so it also detects changes made
    by an interrupted run, a wider lookback or a rebuild.
    """
    committed = {
        (name, period and date.fromisoformat(period), fingerprint)
        for name, period, fingerprint in read_progress(target).get("inputs", [])
    }
    changed = committed.symmetric_difference(_flatten_fingerprints(inputs))
    return {
        name: {period for table, period, _ in changed if table == name}
        for name in inputs
    }


def commit_progress(
    target: Table, inputs: InputFingerprints, **metadata: object
) -> None:
    """Record that `target` is up to date with `inputs`. Call only after the target is written."""
    update_progress(target, inputs=_flatten_fingerprints(inputs), **metadata)


def _flatten_fingerprints(inputs: InputFingerprints) -> list[tuple[str, Period, str]]:
    return [
        (name, *item)
        for name, fingerprints in inputs.items()
        for item in fingerprints.items()
    ]
