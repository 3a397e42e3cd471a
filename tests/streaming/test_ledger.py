from sigsieve.sources.files import write_text
from sigsieve.streaming.ledger import CommitEntry, CommitLog


def test_partial_write_falls_back_to_previous_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.last() == CommitEntry()
    commit_log.record(0, total=1)
    commit_log.record(1, total=5)
    write_text(spark, str(tmp_path / "0.json"), '{"number": 2, "batch_')
    assert commit_log.last() == CommitEntry(1, 1, {"total": 5})
    commit_log.record(2, total=9)
    assert commit_log.last() == CommitEntry(2, 2, {"total": 9})


def test_replayed_batch_supersedes_its_previous_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for slot in "aba":
        commit_log.record(0, slot=slot)
        assert commit_log.last().notes == {"slot": slot}
