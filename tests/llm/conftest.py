import pytest

from hedgerow.llm import components, sieve, similarity


@pytest.fixture
def small_tasks(monkeypatch, salting):
    """Lower the size thresholds so that work is partitioned as it would be for a large, skewed corpus."""
    monkeypatch.setattr(similarity, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(similarity, "ENVOY_PART", 4)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    monkeypatch.setattr(sieve, "RECORDS_PER_RANGE", 1000)
    monkeypatch.setattr(sieve, "FAN_OUT", 4)
