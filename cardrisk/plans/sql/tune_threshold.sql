SELECT * FROM $tuned_policy
