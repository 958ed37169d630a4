SELECT * FROM gate_verdicts
