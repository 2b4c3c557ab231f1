"""Models trained on market data: peer groups, fair value, industry classification, dividend cuts and anomalies."""
