"""Edge case tests for reports, payloads and models, with synthetic input and hand-computed results."""

import pytest

from tests.compare import collect_sorted_rows
from tests.records import create_dataset_df
from wakeline.analytics.fleet import estimate_active_ships, get_top_emitters
from wakeline.models.rates import RateModel
from wakeline.sources.messages import parse_messages


def test_emission_share_is_one_for_single_ship_routes(spark):
    base_record = {"ship_id": "V1", "distance": 1.0, "fuel_consumption": 1.0}
    facts = [
        base_record | {"route_id": str(co2_kg), "co2_emissions": co2_kg}
        for co2_kg in (1.006, 0.006)
    ]
    assert collect_sorted_rows(
        get_top_emitters(create_dataset_df(spark, "stored_facts", facts)), "route_share"
    ) == [(1.0,), (1.0,)]


def test_grand_total_is_returned_without_valid_facts(spark):
    assert collect_sorted_rows(
        estimate_active_ships(create_dataset_df(spark, "stored_facts", [{"id": 1}]))
    ) == [(None, None, 0, 0)]


def test_json_envelope_injection_is_marked_unreadable(spark):
    payloads = [
        '{"distance":1}],"x":[1',
        '{"distance":2}],"sealed":true} junk',
        '{}],"reports":[{},{}',
        "{},{}]}",
    ]
    parsed_df = parse_messages(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    )
    assert collect_sorted_rows(parsed_df, "status") == [("unreadable",)] * 4


def test_predicts_fuel_for_ship_consistently_at_five_times_its_type_rate(spark):
    base_record = {"ship_type": "Tug", "route_id": "R1", "distance": 100.0}
    litres_by_ship = {f"V{ship}": 2000.0 for ship in range(20)} | {"thirsty": 10_000.0}
    records = [
        base_record | {"ship_id": ship, "fuel_consumption": litres}
        for ship, litres in litres_by_ship.items()
    ] * 100
    voyages_df = create_dataset_df(spark, "voyages", records)
    predictions_df = RateModel.fit(voyages_df, "fuel_consumption", []).predict(
        voyages_df, "expected"
    )
    assert dict(
        collect_sorted_rows(predictions_df, "ship_id", "expected")
    ) == pytest.approx(litres_by_ship, rel=0.1)
