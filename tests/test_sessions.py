"""Compare parallel session replay against a sequential reference implementation."""

from itertools import product

from partsdock.jobs import sessions
from tests import one_by_one
from tests.support import NOON, bag, form, read_rows, run_sql_as_dicts, write_tables


def compute_expected_replay(source: str) -> tuple[list[tuple], list[one_by_one.Batch]]:
    valid_forms = {
        row["submission_id"]: row
        for row in run_sql_as_dicts(source, "judged_forms")
        if row["ok"]
    }
    return one_by_one.replay_sessions(read_rows(source, "session_events"), valid_forms)


def summarize_batch_outcomes(batches: list[one_by_one.Batch]) -> list[tuple]:
    return [
        (
            batch.session_id,
            batch.number,
            batch.products[0]["vendor"],
            len(batch.products),
            batch.rejected,
            batch.fate,
            batch.closed_by and batch.closed_by["event_id"],
            batch.downloaded,
        )
        for batch in batches
    ]


def test_replay_matches_reference_for_all_seven_request_sequences(spark, tmp_path):
    action_sequences = product(["add", "generate", "download", "reset"], repeat=7)
    events = [
        {
            "event_id": step * 10**6 + session_index,
            "session_id": str(session_index),
            "event_at": NOON,
            "action_name": action,
            "submission_id": (step * session_index) % 5,
        }
        for session_index, actions in enumerate(action_sequences)
        for step, action in enumerate(actions)
    ]
    forms = [
        form(0),
        form(1),
        form(2, sku="S1"),
        form(3, vendor_name="Bolt & Co"),
        form(4, sku="S1", vendor_name="Bolt & Co"),
    ]
    source = write_tables(tmp_path, session_events=events, product_forms=forms)
    assert bag(sessions.replay_sessions(spark, source)) == bag(
        compute_expected_replay(source)[0]
    )


def test_replay_matches_reference_on_messy_data(spark, messy, either_scale):
    expected_outcomes, expected_batches = compute_expected_replay(messy)
    assert len({outcome for _, _, outcome, _, _ in expected_outcomes}) == 10
    assert bag(sessions.replay_sessions(spark, messy)) == bag(expected_outcomes)
    assert bag(sessions.session_batch_fates(spark, messy)) == bag(
        summarize_batch_outcomes(expected_batches)
    )


def test_replay_matches_reference_on_sample_data(spark, sample_data):
    source = str(sample_data / "sf0.01")
    expected_outcomes, expected_batches = compute_expected_replay(source)
    assert bag(sessions.replay_sessions(spark, source)) == bag(expected_outcomes)
    assert bag(sessions.session_batch_fates(spark, source)) == bag(
        summarize_batch_outcomes(expected_batches)
    )
