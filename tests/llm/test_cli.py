from forumlens.llm import cli
from forumlens.llm.token_files import read_token_files
from forumlens.llm.vocabularies import tokenizer_file
from tests.llm import corpus


def test_cli_converts_labelled_documents_to_token_files_in_training_order(
    spark, tmp_path, capsys
):
    def run_command(name, source, target, *options):
        args = map(str, (name, tmp_path / source, tmp_path / target, *options))
        return cli.run(spark, cli.build_parser().parse_args(list(args)))

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    documents = spark.createDataFrame(
        corpus.generate_labelled_documents(100, seed=0),
        "doc_id long, text string, quality int, toxic int",
    )
    documents.selectExpr("*", "'web' AS source").coalesce(1).write.parquet(
        str(tmp_path / "raw")
    )
    (tmp_path / "schedules.json").write_text('{"source": "web", "weights": [3, 1]}\n')
    tokenizer_args = "--tokenizer", tokenizer_file("byte_bpe_50k.json")
    exit_codes = [
        run_command(
            "train", "raw", "model", "--label", "quality", "--labels", tmp_path / "raw"
        ),
        run_command(
            "filter", "raw", "good", "--label", "quality", "--model", tmp_path / "model"
        ),
        run_command(
            "mix",
            "good",
            "mixed",
            "--schedules",
            tmp_path / "schedules.json",
            "--budget-share",
            2,
        ),
        run_command("encode", "mixed", "encoded", *tokenizer_args),
        run_command(
            "write-tokens",
            "mixed",
            "tokens",
            *tokenizer_args,
            "--end-id",
            50_256,
            "--key",
            "step",
        ),
        run_command("shard", "good", "mixed"),
    ]
    assert (
        exit_codes == [0, 0, 0, 0, 0, 1] and "exists already" in capsys.readouterr().err
    )
    assert read_table("mixed").selectExpr("count(*)", "min(quality)").first() == (
        160,
        1,
    )
    stored_df = (
        read_token_files(spark, str(tmp_path / "tokens"))
        .orderBy("start")
        .select("step", "n_tokens")
    )
    assert (
        stored_df.collect()
        == read_table("encoded")
        .selectExpr("step", "size(ids) + 1")
        .orderBy("step")
        .collect()
    )


def test_cli_identifies_languages_mines_phrases_and_repairs_conversations(
    spark, tmp_path
):
    # The texts are synthetic.
    rows = [
        (1, 2, "user", "fi", "iso kissa."),
        *((1, turn, "user", "en", "the big cat.") for turn in (0, 3)),
    ]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, lang string, text string"
    )
    df.coalesce(1).write.parquet(f"{tmp_path}/in")
    options = {
        "learn-languages": [],
        "identify": ["--model", f"{tmp_path}/learn-languages"],
        "repair": [],
    }
    for name, extra_args in (options | {"phrases": ["--min-count", "2"]}).items():
        assert (
            cli.run(
                spark,
                cli.build_parser().parse_args(
                    [name, f"{tmp_path}/in", f"{tmp_path}/{name}", *extra_args]
                ),
            )
            == 0
        )
    assert (
        spark.read.parquet(f"{tmp_path}/identify").filter("lang_pred = lang").count()
        == 3
    )
    assert spark.read.parquet(f"{tmp_path}/phrases").select(
        "group", "phrase"
    ).collect() == [("en", "the big cat")]
    assert spark.read.parquet(f"{tmp_path}/repair/report").select(
        "gaps", "audit"
    ).collect() == [(1, "KRD")]
    assert spark.read.parquet(f"{tmp_path}/repair/turns").count() == 2
