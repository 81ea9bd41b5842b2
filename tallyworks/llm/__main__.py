from tallyworks.llm.cli import main

main()
