"""Property tests: split quotas, and the request-split law on the stored table."""

import math
from latewing.operators import validation as V
from latewing.sources import tables as TB


def test_valid_plus_rejected_is_every_request(spark, sf001):
    requests = TB.prediction_requests(spark, sf001)
    checked = V.check_requests(requests)
    valid = V.valid_features(checked).count()
    rejected = V.quarantined(checked).count()
    assert valid + rejected == requests.select("request_id").distinct().count()
