list_transform(weights, lambda unit, j: greatest(bias[j] + list_dot_product(unit, inputs), 0))
