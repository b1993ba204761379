import pyarrow as pa
import pytest

from kithgate.llm.frames import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batches,
)


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_arrow_batch_size_uses_default_limit_unless_configured(session_with, chosen):
    session = session_with({ARROW_BATCH_SETTING: chosen} if chosen else {})
    limit_arrow_batches(session)
    texts = session.range(0, 1_000, 1, 1).selectExpr(
        "concat(id, repeat(' word', 2000)) AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert sizes.selectExpr("max(n)").first()[0] == pytest.approx(
        chosen or ARROW_BATCH_BYTES, rel=0.05
    )
