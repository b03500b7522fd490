SELECT metric, job, instance, labels, t, value FROM $window_rates WHERE seconds = 60
