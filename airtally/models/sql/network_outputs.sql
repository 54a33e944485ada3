-- Each row of a relation `cases` with the output of its `layers` for its scaled `inputs`.
WITH scaled AS (
    SELECT * REPLACE (list_transform(inputs, lambda x, i: (x - mean[i]) / scale[i]) AS inputs)
    FROM cases
), first_layer AS (
    SELECT * REPLACE (${rectified_layer} AS inputs)
    FROM (SELECT *, layers[1].weights AS weights, layers[1].bias AS bias FROM scaled)
), second_layer AS (
    SELECT * REPLACE (${rectified_layer} AS inputs)
    FROM (SELECT * REPLACE (layers[2].weights AS weights, layers[2].bias AS bias) FROM first_layer)
), third_layer AS (
    SELECT * REPLACE (${rectified_layer} AS inputs)
    FROM (SELECT * REPLACE (layers[3].weights AS weights, layers[3].bias AS bias) FROM second_layer)
)
SELECT * EXCLUDE (inputs, layers, mean, scale, weights, bias),
       layers[4].bias[1] + list_dot_product(layers[4].weights[1], inputs) AS predicted
FROM third_layer
