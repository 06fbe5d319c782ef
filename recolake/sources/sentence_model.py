"""A pretrained sentence encoder, loaded from shared storage inside a task."""

from collections.abc import Sequence

import numpy as np

from recolake.sources.files import read_from_task

WINDOW_TOKENS = 256
WINDOWS_PER_BATCH = 16


class SentenceModel:
    """A transformer exported to a folder as `model.onnx` and `tokenizer.json`.

    A text's vector is the mean of its token vectors. A long text is run window by window, so all
    of it counts. This needs the optional packages onnxruntime and tokenizers on the executors.
    """

    def __init__(self, model_dir: str):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(
            read_from_task(f"{model_dir}/tokenizer.json")
        )
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(WINDOW_TOKENS)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model_bytes = read_from_task(f"{model_dir}/model.onnx")
        self._network = onnxruntime.InferenceSession(model_bytes, options)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(
                self._tokenizer.encode_batch(list(texts))
            )
            for window in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, token_ids = zip(*windows)
        batch_starts = range(0, len(token_ids), WINDOWS_PER_BATCH)
        window_sums = np.concatenate(
            [
                self._token_sums(token_ids[i : i + WINDOWS_PER_BATCH])
                for i in batch_starts
            ]
        )
        text_sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(text_sums, list(text_indices), window_sums)
        token_counts = np.bincount(
            text_indices, weights=[len(ids) for ids in token_ids]
        )
        return text_sums / np.maximum(token_counts, 1)[:, None]

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {
            node.name: inputs[node.name] for node in self._network.get_inputs()
        }
        return np.einsum(
            "wtd,wt->wd", self._network.run(None, input_feed)[0], mask, dtype=np.float64
        )
