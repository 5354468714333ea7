"""Test the pipeline from raw records to published graph points against explicit expected rows."""

from footing.operators.profiles import parse_profile_saves
from footing.operators.risk_join import to_graph_records, join_scores_to_profiles
from footing.operators.scores import score_events
from footing.plans.decoding.changes import set_member_decode
from footing.plans.quality.quarantine import change_feed_quarantine
from tests.compare import collect_sorted_rows
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.records import (
    b64,
    make_set_entry,
    make_feed_df,
    make_profile,
    make_profile_save,
    make_record,
    make_score_event,
    make_set_write,
    write_data_dir,
)

ADA, BEN = "ada@home.test", "ben@home.test"


def decode_saved_emails(spark, *payloads):
    return [
        email
        for (email,) in collect_sorted_rows(
            parse_profile_saves(make_feed_df(spark, *payloads)).select("email")
        )
    ]


def decode_ordered_events(spark, *payloads):
    events_df = score_events(make_feed_df(spark, *payloads)).orderBy("record_offset")
    return [tuple(row) for row in events_df.select("customer", "score").collect()]


def collect_graph_records(spark, scores, changes):
    return collect_sorted_rows(
        to_graph_records(
            join_scores_to_profiles(
                make_feed_df(spark, *scores), make_feed_df(spark, *changes)
            )
        )
    )


def test_parses_profile_fields_from_save(spark):
    payload = make_profile_save(
        ADA, "1941-06-02", customerName='Ada "Dot" Löw', phone=5550101
    )
    saves_df = parse_profile_saves(make_feed_df(spark, payload))
    assert collect_sorted_rows(
        saves_df.select("customerName", "email", "phone", "birthDay", "birthYear")
    ) == [('Ada "Dot" Löw', ADA, "5550101", "1941-06-02", "1941")]


def test_reads_only_first_member_of_primary_entry_list(spark):
    ada = make_set_entry(make_profile(ADA))
    ben = make_set_entry(make_profile(BEN))
    two_members = make_set_write("Customer", ada, ben)
    mismatched_lists = make_set_write("Customer", ada, zsetEntries=[ben])
    secondary_list_only = make_set_write("Customer", ben, zSetEntries=None)
    assert decode_saved_emails(
        spark, two_members, mismatched_lists, secondary_list_only
    ) == [ADA, ADA]


def test_parses_profiles_only_from_customer_set(spark):
    other_sets = ["customer", "Customers", "Assessor"]
    assert (
        decode_saved_emails(
            spark,
            *(
                make_set_write(name, make_set_entry(make_profile(ADA)))
                for name in other_sets
            ),
        )
        == []
    )


def test_recognises_json_escaped_key(spark):
    escaped_key = "".join(f"\\u{ord(char):04x}" for char in b64("Customer"))
    assert decode_saved_emails(
        spark, make_profile_save(ADA).replace(b64("Customer"), escaped_key)
    ) == [ADA]


def test_profile_email_and_birth_day_may_be_empty_but_not_null(spark):
    payloads = [
        make_profile_save(None),
        make_profile_save(ADA, None),
        make_profile_save("", ""),
    ]
    assert decode_saved_emails(spark, *payloads) == [""]


def test_malformed_change_records_are_dropped_without_error(spark):
    invalid_entry_lists = [
        make_set_write("Customer"),
        make_set_write("Customer", {"element": "a"}),
    ]
    assert decode_saved_emails(spark, *MALFORMED_PAYLOADS, *invalid_entry_lists) == []


def test_malformed_score_records_become_null_rows(spark):
    assert decode_ordered_events(spark, *MALFORMED_PAYLOADS) == [(None, None)] * len(
        MALFORMED_PAYLOADS
    )


def test_non_numeric_score_preserves_customer(spark):
    payloads = [
        make_score_event(ADA, score)
        for score in [7, "7.0", "NaN", None, [7], {"score": 7}]
    ]
    score_first = f'{{"score":{{"customer":"{BEN}"}},"customer":"{ADA}"}}'
    assert (
        decode_ordered_events(spark, *payloads, score_first)
        == [(ADA, 7.0)] + [(ADA, None)] * 6
    )


def test_graph_record_has_four_string_fields_keyed_by_customer(spark):
    scores = [make_score_event("é@home.test", score) for score in [-1.4, 7, None]]
    prefix = '{"customer":"é@home.test",'
    suffix = '"email":"é@home.test","birthYear":"1941"}'
    assert collect_graph_records(
        spark, scores, [make_profile_save("é@home.test", "1941-06-02")]
    ) == [
        ("é@home.test", f"{prefix}{suffix}"),
        ("é@home.test", f'{prefix}"score":"-1.4",{suffix}'),
        ("é@home.test", f'{prefix}"score":"7.0",{suffix}'),
    ]


def test_scores_join_to_saves_many_to_many(spark):
    assert (
        len(
            collect_graph_records(
                spark, [make_score_event(ADA, 1.0)] * 3, [make_profile_save(ADA)] * 2
            )
        )
        == 6
    )


def test_join_requires_exact_email_match(spark):
    scores = [
        make_score_event(customer, 1.0) for customer in [None, ADA.upper(), f"{ADA} "]
    ]
    assert (
        collect_graph_records(
            spark, scores, [make_profile_save(ADA), make_profile_save(None)]
        )
        == []
    )


def test_non_object_entry_does_not_affect_other_members(spark, tmp_path):
    payload = make_set_write("Customer", make_set_entry(make_profile(ADA), 2), 7)
    data_dir = write_data_dir(tmp_path, {"change_feed": [make_record(payload, 0)]})
    assert decode_saved_emails(spark, payload) == [ADA]
    members_df = set_member_decode(spark, data_dir).select(
        "member_no", "member_text", "member_score"
    )
    assert collect_sorted_rows(members_df) == [
        (0, make_profile(ADA), 2.0),
        (1, None, None),
    ]
    assert change_feed_quarantine(spark, data_dir).isEmpty()
