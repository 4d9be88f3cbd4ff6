from rainloom.cli import main

main()
