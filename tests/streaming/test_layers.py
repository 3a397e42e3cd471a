from sigsieve.streaming.layers import Layer, count_retained_layers


def test_compaction_bounds_layer_count_and_write_amplification():
    layers, n_written, n_batches = [], 0, 20_000
    for _ in range(n_batches):
        n_retained = count_retained_layers(layers, 1, max_layers=16)
        layers[n_retained:] = [
            Layer(0, 1 + sum(layer.n_rows for layer in layers[n_retained:]))
        ]
        n_written += layers[-1].n_rows
        assert len(layers) <= 16
    assert sum(layer.n_rows for layer in layers) == n_batches
    assert n_written < 15 * n_batches
