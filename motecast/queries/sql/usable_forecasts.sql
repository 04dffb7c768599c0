SELECT
    *,
    y_true * y_pred AS tp,
    (1 - y_true) * y_pred AS fp,
    y_true * (1 - y_pred) AS fn,
    (1 - y_true) * (1 - y_pred) AS tn
FROM forecast_log
WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
