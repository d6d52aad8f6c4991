SELECT model_id, cover_class, labelled, predicted, correct,
       correct / greatest(predicted, 1) AS class_precision,
       correct / greatest(labelled, 1) AS class_recall,
       2 * correct / (labelled + predicted) AS f1
FROM class_tallies
