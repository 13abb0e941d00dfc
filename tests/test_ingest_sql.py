"""Topic decoding against plain SQL over the same tables."""

import pytest

from postlens.plans import ingest as P
from tests.conftest import assert_same_rows

CASES = [
    (P.decode_messages, P.DECODE_MESSAGES_SQL),
    (P.to_posts, P.TO_POSTS_SQL),
    (P.dead_letter_messages, P.DEAD_LETTER_MESSAGES_SQL),
    (P.watermark_loss_report, P.WATERMARK_LOSS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_sql(spark, job, sql, folder, sf001):
    data_dir = sf001.replace("sf0.01", folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
