from datetime import date

import pytest
from tillwise.cli import build_parser
from tillwise.offers import VISIT_CAMPAIGN
from tillwise.operators.rewards import RewardRules


def test_options_override_only_specified_fields():
    goal_json = '{"end_date": "2022-10-15"}'
    options = build_parser().parse_args(
        ["offers_visit_frequency", "data", "--goal", goal_json, "--marts-dir", "1"]
    )
    assert options.goal == VISIT_CAMPAIGN.goal._replace(end_date=date(2022, 10, 15))
    assert options.marts_dir == "1"
    assert "reward" not in options


def test_list_options_parse_into_typed_items():
    rules_json = '[{"churn_limit": 1, "share_limit": 2.5, "margin_share": 3}]'
    options = build_parser().parse_args(
        ["reward_parameter_sweep", "data", "--rewards", rules_json]
    )
    assert options.rewards == [RewardRules(1, 2.5, 3)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["reward_determination", "data", "--reward", '{"churn": 1}'],
        ["reward_determination", "data", "--reward", "3"],
        ["segment_migration", "data", "--days", "many"],
        ["receive_files", "data", "--table", "cards"],
    ],
)
def test_invalid_options_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)
    assert "usage:" in capsys.readouterr().err
