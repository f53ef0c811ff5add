"""DataFrame-to-DataFrame operators: address matching, energy reports,
profiling, features, clustering, prediction and the certificate feed."""
