import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, EDGE_CASE_URLS
from tests.support import Tables


@pytest.fixture(scope="session")
def corpus(request, data_root, tmp_path_factory) -> Tables:
    """The smallest `documents`, `labels` and `pages` plus edge-case rows, unless `--tables` selects a dataset."""
    if tables_dir := request.config.getoption("--tables", None):
        return Tables(data_root / tables_dir)
    base = Tables(data_root / "sf0.001")
    out_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": (i - 3) * 10**12 - 1, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [{"doc_id": -1, "toxic": None}, {"doc_id": 77_777, "toxic": 1}],
        "pages": [
            {"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)
        ],
    }
    for name, rows in extra_rows.items():
        pq.write_table(
            pa.Table.from_pylist(base[name] + rows, base.arrow(name).schema),
            out_dir / f"{name}.parquet",
        )
    return Tables(out_dir)
