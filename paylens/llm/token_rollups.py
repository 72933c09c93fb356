"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds inserted, deleted and recounted documents. Its net
effect on the totals is committed under the batch's id, once: a batch that
is sent again, say after a lost driver, finds its commit and changes nothing.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import uuid

import tiktoken
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import read_table, staged, with_text_column
from paylens.sources.reports import output_root

#: How a text is cut before the byte pairs of each piece are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})


def count_tokens(docs: DataFrame, vocabularies: list[str]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``counts``: its tokens under each vocabulary; null and empty texts have none.

    ``vocabularies`` are files of byte-pair ranks on the driver (about a
    megabyte each); their content is sent to the executors, which need no copy.
    """
    files = []
    for vocabulary in vocabularies:
        with open(vocabulary, "rb") as file:
            files.append(file.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def count(text: bytes) -> list[int]:
        words = text.decode("utf-8", "replace")
        return [len(_encoding(ranks).encode_ordinary(words)) for ranks in sent.value]

    return with_text_column(docs, "counts", "array<long>", count)


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """The signed rows that lead from one state of some documents to another.

    Both have ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. Inserts
    have no state before, deletes none after, revised counts have both.
    """
    signed = [
        state.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"), (F.col("n_tokens") * sign).alias("n_tokens"))
        for state, sign in ((before, -1), (after, 1))
        if state is not None
    ]
    return functools.reduce(DataFrame.unionByName, signed)


class TokenLedger:
    """Committed batches under one folder; the totals are the sum over all of them.

    A batch's changes are written to a folder of their own. Then a small
    file names that folder. It is written in full under another name before
    it gets the batch's id, which is the commit: that can be done only once,
    and changes without one are never read.
    """

    SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch's net changes; False if the batch was committed before."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
            raise ValueError(f"batch {batch!r} may have letters, digits, _ and - only")
        files, marker = self._path(f"commits/{batch}")
        if files.exists(marker):
            return False
        data = f"{batch}-{uuid.uuid4().hex}"
        net = changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        net.filter("n_docs != 0 OR n_tokens != 0").write.parquet(f"{self.folder}/changes/{data}")
        _, draft = self._path(f"drafts/{data}")
        out = files.create(draft, False)
        out.write(bytearray(data.encode()))
        out.close()
        files.mkdirs(marker.getParent())
        context = self.spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(marker.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(draft, marker, self.spark.sparkContext._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError:
            if files.exists(marker):  # another writer committed the batch meanwhile
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups that are empty again are left out."""
        files, commits = self._path("commits")
        if not files.exists(commits):
            return self.spark.createDataFrame([], self.SCHEMA)
        names = [row.value for row in self.spark.read.text(f"{self.folder}/commits").collect()]
        changes = self.spark.read.schema(self.SCHEMA).parquet(*[f"{self.folder}/changes/{name}" for name in names])
        sums = changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.filter("n_docs != 0 OR n_tokens != 0")


def token_totals(
    docs: DataFrame, labels: DataFrame, ledger: TokenLedger, vocabulary: str, second_vocabulary: str
) -> DataFrame:
    """Loads ``docs``, withdraws the toxic ones and recounts those of poor quality with another vocabulary."""
    first, second = (os.path.basename(v).split(".")[0] for v in (vocabulary, second_vocabulary))
    counts = staged(count_tokens(docs.select("doc_id", "source", "lang", "text"), [vocabulary, second_vocabulary]), "token-counts")

    def under(number: int, name: str) -> DataFrame:
        return counts.withColumn("n_tokens", F.col("counts")[number]).withColumn("tokenizer", F.lit(name))

    counted, recounted = under(0, first), under(1, second)
    ledger.commit("load", signed_changes(None, counted))
    toxic = labels.filter("toxic = 1").select("doc_id").distinct()
    ledger.commit("withdraw", signed_changes(counted.join(toxic, "doc_id", "left_semi"), None))
    poor = labels.filter("quality = 0 AND coalesce(toxic, 0) != 1").select("doc_id").distinct()
    poor = poor.join(toxic, "doc_id", "left_anti")  # repeated labels may say both
    before, after = (rows.join(poor, "doc_id", "left_semi") for rows in (counted, recounted))
    ledger.commit("recount", signed_changes(before, after))
    return ledger.totals()


def token_totals_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token totals of the documents after a load, a withdrawal of toxic texts and a recount of poor ones.

    ``tokenizers`` is the folder of the rank files, by default that named by TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    ledger = TokenLedger(spark, f"{output_root(spark)}/llm/token-ledger-{uuid.uuid4().hex}")
    return token_totals(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        ledger,
        os.path.join(tokenizers, "byte_bpe_50k.tiktoken"),
        os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"),
    )
