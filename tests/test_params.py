"""Parameter lists, ``$name`` splicing and bound markers."""

from lakeload.functions.params import bound_args, format_parameters, parse_parameters, splice


def test_splice_longest_name_first_and_other_dollars_untouched():
    params = {"a": "1", "ab": "2", "s": "x y=z"}
    assert splice("$a $ab '$s' '$.k'", params) == "1 2 'x y=z' '$.k'"


def test_splice_does_not_clobber_longer_unknown_names():
    assert splice("$a $abc", {"a": "1"}) == "1 $abc"


def test_splice_does_not_rescan_inserted_text():
    assert splice("$a", {"a": "$b", "b": "no"}) == "$b"


def test_splice_double_dollar_bindings_before_single():
    out = splice("$$temp_fact $temp", {"temp": "T"}, {"temp_fact": "temp20211"})
    assert out == "temp20211 T"


def test_parse_parameters_splits_at_first_equals():
    assert parse_parameters("tenant=mercado central,year=2021,q=a=b") == {
        "tenant": "mercado central", "year": "2021", "q": "a=b"}
    assert parse_parameters(None) == {}
    assert parse_parameters("a=,b=1") == {"a": "", "b": "1"}


def test_format_round_trip():
    p = {"tenant": "acme", "year": "2023"}
    assert parse_parameters(format_parameters(p)) == p


def test_bound_args_only_named_markers():
    assert bound_args("SELECT :tenant, ':x'", {"tenant": "a", "year": 1}) == {"tenant": "a"}
