-- count, mean, sample stddev, min and max per column
SELECT 'Survived' AS column_name, count(Survived) AS count, avg(CAST(Survived AS DOUBLE)) AS mean, stddev_samp(CAST(Survived AS DOUBLE)) AS stddev, min(CAST(Survived AS DOUBLE)) AS min_num, max(CAST(Survived AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'Pclass' AS column_name, count(Pclass) AS count, avg(CAST(Pclass AS DOUBLE)) AS mean, stddev_samp(CAST(Pclass AS DOUBLE)) AS stddev, min(CAST(Pclass AS DOUBLE)) AS min_num, max(CAST(Pclass AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'Sex', count(Sex), NULL, NULL, NULL, NULL, min(Sex), max(Sex) FROM passengers
UNION ALL
SELECT 'Age' AS column_name, count(Age) AS count, avg(CAST(Age AS DOUBLE)) AS mean, stddev_samp(CAST(Age AS DOUBLE)) AS stddev, min(CAST(Age AS DOUBLE)) AS min_num, max(CAST(Age AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'SibSp' AS column_name, count(SibSp) AS count, avg(CAST(SibSp AS DOUBLE)) AS mean, stddev_samp(CAST(SibSp AS DOUBLE)) AS stddev, min(CAST(SibSp AS DOUBLE)) AS min_num, max(CAST(SibSp AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'Parch' AS column_name, count(Parch) AS count, avg(CAST(Parch AS DOUBLE)) AS mean, stddev_samp(CAST(Parch AS DOUBLE)) AS stddev, min(CAST(Parch AS DOUBLE)) AS min_num, max(CAST(Parch AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'Fare' AS column_name, count(Fare) AS count, avg(CAST(Fare AS DOUBLE)) AS mean, stddev_samp(CAST(Fare AS DOUBLE)) AS stddev, min(CAST(Fare AS DOUBLE)) AS min_num, max(CAST(Fare AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM passengers
UNION ALL
SELECT 'Embarked', count(Embarked), NULL, NULL, NULL, NULL, min(Embarked), max(Embarked) FROM passengers
