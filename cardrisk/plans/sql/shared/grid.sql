SELECT i::INTEGER AS step, i * 1e-2 + 1e-2 AS candidate FROM range(99) steps(i)
