"""Index records and their publication through a transport."""

import json
import os

from corpusflow.operators import corpus

VIEW = "id string, rev int, nom string, langue string, emplacement string, accessright string, content string"


def test_payload_keeps_nulls_and_lists(spark):
    rows = [("a", 3, None, "fr", '["x","y"]', "[bad", "texte"), ("b", None, "n", None, None, "null", None)]
    records = corpus.build_index_records(spark.createDataFrame(rows, VIEW)).collect()
    payloads = {r.id: json.loads(r.payload) for r in records}
    assert payloads["a"] == {"id": "a", "rev": 3, "nom": None, "langue": "fr", "emplacement": ["x", "y"],
                             "accessright": [], "content": "texte"}
    assert payloads["b"] == {"id": "b", "rev": None, "nom": "n", "langue": None, "emplacement": [],
                             "accessright": [], "content": None}


class FailingTransport:
    """Stands in for an index service that rejects one id."""

    def __call__(self):
        def post(item_id, payload):
            if item_id == "bad":
                raise ConnectionError("index unavailable")
            return 200
        return post
