"""Language identification with a bidirectional gated recurrent network over bytes.

A text is cut into windows of `WINDOW` bytes. The network reads each window
forwards and backwards, gives every byte a probability for every language, and a
document's probabilities are the mean over all its bytes.

The network is fitted in numpy by backpropagation through time on a bounded
sample: at most `max_documents` labelled documents per language (those with the
lowest hash of their id) and `windows_per_document` windows spread over each of
them. Prediction reads every byte of every text.

Defined results for odd input: a null text, or one without any letter, gets the
language `und` and score 0; so does every text when nothing is labelled. Ties go
to the language that sorts first. Repeated rows get equal results. An empty
table gives an empty result. Only the named columns are read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import text_chunks

WINDOW = 96
UNKNOWN = "und"
_BATCH = 1024


class ByteTagger:
    """Per-byte language probabilities.

    Arrays keep the batch on their last axis. The leading axis of `inputs` and
    `recurrent` is the reading direction; their rows are the update gate, the
    reset gate and the new content.
    """

    def __init__(self, classes: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden, self.classes = hidden, classes
        shapes = {
            "inputs": ((2, 3 * hidden, 256), 0.3),
            "recurrent": ((2, 3 * hidden, hidden), scale),
            "out": ((classes, 2 * hidden), scale),
            "bias": ((classes, 1), 0.0),
        }
        self.params = {k: rng.normal(0, 1, shape).astype(np.float32) * np.float32(s) for k, (shape, s) in shapes.items()}

    def _read(self, windows, keep=None):
        """States (steps, 2 * hidden, rows) of both directions; `keep` collects what training needs."""
        h, (steps, rows) = self.hidden, windows.shape
        inputs, recurrent = self.params["inputs"], self.params["recurrent"]
        x, u = np.empty((2, 2, 3 * h, rows), np.float32)
        state = np.zeros((2, h, rows), np.float32)
        states = np.empty((steps, 2 * h, rows), np.float32)
        for t in range(steps):
            np.take(inputs[0], windows[t], axis=1, out=x[0], mode="clip")
            np.take(inputs[1], windows[steps - 1 - t], axis=1, out=x[1], mode="clip")
            np.matmul(recurrent, state, out=u)
            gates, new = u[:, : 2 * h], u[:, 2 * h :]
            gates += x[:, : 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            inner = new.copy() if keep is not None else None
            new *= gates[:, h:]
            new += x[:, 2 * h :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state.copy(), gates[:, :h].copy(), gates[:, h:].copy(), new.copy(), inner))
            state -= new
            state *= gates[:, :h]
            state += new
            states[t, :h], states[steps - 1 - t, h:] = state
        return states

    def _label(self, states):
        scores = np.matmul(self.params["out"], states)
        scores += self.params["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, windows):
        """(steps, classes, rows) for byte windows (steps, rows)."""
        return self._label(self._read(windows))

    def gradients(self, windows, lengths, labels, weights):
        """Gradients of the mean weighted cross-entropy over the real bytes."""
        h, (steps, rows) = self.hidden, windows.shape
        kept = []
        states = self._read(windows, kept)
        error = self._label(states)
        error[:, labels, np.arange(rows)] -= 1
        real = (np.arange(steps)[:, None] < lengths) * weights
        error *= (real / max(real.sum(), 1e-9)).astype(np.float32)[:, None]
        back = np.matmul(self.params["out"].T, error)
        recurrent = self.params["recurrent"]
        slope = np.zeros_like(recurrent)
        to_inputs = np.empty((2, 3 * h, steps, rows), np.float32)
        carried = np.zeros((2, h, rows), np.float32)
        for t in reversed(range(steps)):
            before, update, reset, new, inner = kept[t]
            carried[0] += back[t, :h]
            carried[1] += back[steps - 1 - t, h:]
            d_new = carried * (1 - update) * (1 - new * new)
            d_gates = np.concatenate(
                (carried * (before - new) * update * (1 - update), d_new * inner * reset * (1 - reset)), axis=1
            )
            to_state = np.concatenate((d_gates, d_new * reset), axis=1)
            to_inputs[:, : 2 * h, t], to_inputs[:, 2 * h :, t] = d_gates, d_new
            slope += np.matmul(to_state, before.transpose(0, 2, 1))
            carried = carried * update + np.matmul(recurrent.transpose(0, 2, 1), to_state)
        seen = np.zeros((2, steps * rows, 256), np.float32)
        for way, order in enumerate((windows, windows[::-1])):
            seen[way, np.arange(steps * rows), order.ravel()] = 1
        return {
            "inputs": np.matmul(to_inputs.reshape(2, 3 * h, -1), seen),
            "recurrent": slope,
            "out": np.einsum("tcr,thr->ch", error, states, optimize=True),
            "bias": error.sum(axis=(0, 2))[:, None],
        }

    def fit(self, windows, lengths, labels, epochs=4, batch=96, rate=0.02, seed=7):
        """Adam over shuffled batches of windows (steps, rows); classes weigh the same whatever their share."""
        rng = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=self.classes) / max(len(labels), 1)
        weights = (1 / np.maximum(share, 1e-6))[labels]
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        total = epochs * -(-len(labels) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                step += 1
                now = rate * (1 - 0.9 * step / total)
                for k, g in self.gradients(windows[:, part], lengths[part], labels[part], weights[part]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.params[k] -= (now * change).astype(np.float32)
        return self


def cut_windows(data, offsets):
    """Byte windows (rows, WINDOW), their lengths and the text each belongs to; short ones end in zeros."""
    per_text = -(-np.diff(offsets) // WINDOW)
    text_of = np.repeat(np.arange(len(per_text)), per_text)
    firsts = np.cumsum(per_text) - per_text
    starts = offsets[text_of] + (np.arange(len(text_of)) - firsts[text_of]) * WINDOW
    lengths = np.minimum(offsets[text_of + 1] - starts, WINDOW)
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts].copy()
    windows[np.arange(WINDOW) >= lengths[:, None]] = 0
    return windows, lengths, text_of


def document_probabilities(model: ByteTagger, column: pa.Array) -> np.ndarray:
    """Mean probabilities over all bytes of every text (zeros for an empty one)."""
    out = np.zeros((len(column), model.classes))
    for first, data, offsets in text_chunks(column):
        windows, lengths, text_of = cut_windows(data, offsets)
        for at in range(0, len(windows), _BATCH):
            part = slice(at, at + _BATCH)
            p = model.probabilities(np.ascontiguousarray(windows[part].T, dtype=np.intp))
            p *= (np.arange(WINDOW)[:, None] < lengths[part])[:, None]
            np.add.at(out, first + text_of[part], p.sum(axis=0).T)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-12)


def _sample_windows(docs: DataFrame, lang_col, text_col, id_col, max_documents, windows_per_document):
    """Bounded labelled windows, on the driver, and the sorted languages."""
    known = docs.select(
        docs[lang_col].alias("lang"), docs[text_col].alias("text"), F.xxhash64(docs[id_col]).alias("place")
    ).dropna(subset=["lang", "text"])
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None, []
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, max_documents / n))])
    chosen = known.where((F.pmod("place", F.lit(1 << 40)) / float(1 << 40)) < share[F.col("lang")])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                cut, lengths, text_of = cut_windows(data, offsets)
                n = np.bincount(text_of, minlength=len(offsets) - 1)
                number = np.arange(len(text_of)) - (np.cumsum(n) - n)[text_of]
                n = n[text_of]
                spread = number * windows_per_document // np.maximum(n, 1)
                previous = (number - 1) * windows_per_document // np.maximum(n, 1)
                take = np.flatnonzero((n <= windows_per_document) | (spread != previous))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + text_of[take])),
                        pa.array([w[:k].tobytes() for w, k in zip(cut[take], lengths[take])], pa.binary()),
                    ],
                    ["lang", "window"],
                )

    rows = chosen.select("lang", "text").mapInArrow(windows, "lang string, window binary").toPandas()
    return rows.sort_values(["lang", "window"], ignore_index=True), sorted(counts)


def fit_tagger(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_documents: int = 300,
    windows_per_document: int = 4,
) -> tuple[ByteTagger, list[str]]:
    """Network and languages learned from the labelled rows of `docs`."""
    rows, languages = _sample_windows(docs, lang_col, text_col, id_col, max_documents, windows_per_document)
    model = ByteTagger(max(len(languages), 1))
    if languages and len(rows):
        lengths = rows["window"].str.len().to_numpy()
        windows = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w in rows["window"]), np.uint8)
        labels = np.searchsorted(languages, rows["lang"])
        model.fit(windows.reshape(-1, WINDOW).T.astype(np.intp), lengths, labels)
    return model, languages


def predict_language(
    docs: DataFrame, model: ByteTagger, languages: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, lang_pred, score) for every row of `docs`."""
    rows = docs.select(
        docs[id_col].alias("id"), F.when(docs[text_col].rlike(r"\p{L}"), docs[text_col]).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            p = document_probabilities(model, batch.column(1))
            best = np.where((p.sum(axis=1) == 0) | (not languages), len(languages), p.argmax(axis=1))
            score = np.where(best == len(languages), 0.0, p.max(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
            )

    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
