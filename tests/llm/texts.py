"""Test data for the corpus tests. All words, names, addresses, accounts and keys in these tests are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from gridcrest.llm.queries import read_sql_definition
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Column names the operators use internally. They are added to every test table to catch name collisions.
CONFLICTING_COLUMNS = """
    doc_key words _words w i line at verdict kept spans score labels matches size node digest place row start base
    content anchor prompt host seed slot n_words component_id lang_pred held_out has_words""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "1 2",
    "\x00",
    "no\u00a0break\u2003here",
    "İ ß 𝒳 👩\u200d🔬 中文\r\n",
    "a" * 300,
]


def generate_text(seed, n_words, syllables="ka lo mi ren sut vo za pel dor wi"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word if i % 5 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_edge_cases(texts):
    """Return (id, text) rows for the texts and edge cases, plus a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[0]), (None, texts[-1]), (None, None)]


def _add_conflicting_columns(table_name, rows):
    n_columns = SCHEMAS[table_name].count(",") + 1
    schema = ", ".join(
        [SCHEMAS[table_name], *(f"`{column}` string" for column in CONFLICTING_COLUMNS)]
    )
    return schema, [
        (*row, *[None] * (n_columns - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ]


def make_corpus_df(spark, rows, table_name="documents"):
    """Create a DataFrame from values for a table's leading columns, filling its remaining columns with nulls."""
    return make_df(spark, *_add_conflicting_columns(table_name, rows))


def write_corpus(data_dir, **tables):
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(
                *_add_conflicting_columns(table_name, tables.get(table_name, []))
            ),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT {_get_column_list(table)} FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(read_sql_definition(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _get_column_list(table):
    return ", ".join(column.split()[0] for column in SCHEMAS[table].split(","))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
