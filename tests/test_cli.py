import pytest

from ledgertide.cli import main
from ledgertide.queries.catalog import discover_queries
from ledgertide.queries.defaults import TOKEN
from ledgertide.settings import MAINNET_ENTITIES, TRANSFER_TOPIC
from ledgertide.sources.tables import read_published
from tests.builders import (
    make_block_payload,
    make_raw_log,
    make_raw_transaction,
    values,
    hex_word,
)


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(
        f"{name}(" in output and query.__doc__
        for name, query in discover_queries().items()
    )


def test_run_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--root", "anywhere", "no_such_query"])
    assert "invalid choice" in capsys.readouterr().err


def test_end_to_end_from_landing_file_to_labeled_report(spark, tmp_path, capsys):
    landing_dir, root_dir, report_dir = (
        tmp_path / name for name in ("landing", "root", "report")
    )
    wallet, label, _ = MAINNET_ENTITIES[3]
    log = make_raw_log(
        0, 75_000, topics=[TRANSFER_TOPIC, hex_word(int(wallet, 16)), hex_word(2)]
    )
    landing_dir.mkdir()
    (landing_dir / "blocks.json").write_text(
        f"{make_block_payload(5, [make_raw_transaction()], [log])}\n" * 2
    )

    def run_command(name: str, *args) -> str:
        main([name, "--root", str(root_dir), *map(str, args)])
        return capsys.readouterr().out

    run_command(
        "ingest", "--landing", landing_dir, "--token", TOKEN.contract, "--drain"
    )
    assert "150000.00" in run_command("summary")
    assert "150000.0" in run_command("monitor", "--landing", landing_dir, "--drain")
    run_command("compact")
    assert hex_word(50) in run_command("settle", "--landing", landing_dir)
    run_command("registry", "--data", tmp_path)
    statement = (
        "SELECT sum(amount) FROM token_transfers WHERE from_address = ? AND amount > ?"
    )
    assert "75000.000000" in run_command("sql", statement, wallet, 10)
    run_command("run", "top_senders", "limit=1", "--publish", report_dir)
    published_df = read_published(spark, str(report_dir))
    assert values(published_df, "entity_label", "total_text") == [(label, "$75,000.00")]
